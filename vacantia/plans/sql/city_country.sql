-- One country name per city: that of its newest offer (then greatest job_id).
WITH offer AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_offer
      ORDER BY collected_at DESC, offer_url ASC NULLS LAST, job_title ASC NULLS LAST) AS rn
    FROM silver_offers) WHERE rn = 1),
req AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_offer
      ORDER BY collected_at DESC, seniority ASC NULLS LAST,
        CAST(alternative_job_titles AS VARCHAR), CAST(offer_languages AS VARCHAR),
        CAST(skills_languages AS VARCHAR), CAST(skills_frameworks AS VARCHAR),
        CAST(skills_aptitudes AS VARCHAR), CAST(skills_soft AS VARCHAR)) AS rn
    FROM silver_requirements) WHERE rn = 1),
rel AS (
  SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY id_offer
      ORDER BY collected_at DESC, score_relevancy DESC NULLS LAST) AS rn
    FROM silver_relevancy) WHERE rn = 1),
gold AS (
  SELECT o.id_offer, o.api_source, o.job_title, o.offer_description, o.contract_type, o.is_remote,
         r.alternative_job_titles, r.offer_languages, r.seniority, r.skills_languages, r.skills_frameworks,
         r.skills_aptitudes, r.skills_soft, v.score_relevancy, v.explanation,
         c.company_name, c.website, c.primary_type, l.city, l.country, l.lat, l.lon,
         o.offer_url, o.published_at, o.collected_at
  FROM offer o
  LEFT JOIN req r ON r.id_offer = o.id_offer
  LEFT JOIN rel v ON v.id_offer = o.id_offer
  LEFT JOIN silver_companies c ON c.id_company = o.id_company
  LEFT JOIN silver_locations l ON l.id_location = o.id_location),
country_alias AS (
  SELECT alias, min(name) AS name FROM lookup_entries WHERE kind = 'country' GROUP BY alias),
serving AS (
  SELECT g.id_offer AS job_id, g.api_source, g.job_title, g.contract_type, coalesce(g.is_remote, false) AS is_remote,
         g.offer_languages, g.seniority, g.skills_languages, g.skills_frameworks, g.skills_aptitudes, g.skills_soft,
         g.alternative_job_titles, g.score_relevancy, g.explanation,
         coalesce(g.company_name, 'unknown') AS company_name, g.website, g.primary_type, g.city,
         coalesce(g.country, 'Not specified') AS country, g.lat AS latitude, g.lon AS longitude, g.offer_url,
         g.published_at, g.collected_at, ca.name AS country_full,
         list_filter(
           coalesce(g.skills_languages, []::VARCHAR[]) || coalesce(g.skills_frameworks, []::VARCHAR[])
           || coalesce(g.skills_aptitudes, []::VARCHAR[]) || coalesce(g.skills_soft, []::VARCHAR[])
           || coalesce(g.alternative_job_titles, []::VARCHAR[]), lambda x: x IS NOT NULL) AS all_keywords
  FROM gold g LEFT JOIN country_alias ca ON ca.alias = coalesce(g.country, 'Not specified'))
SELECT city, arg_max(country_full, (collected_at, job_id)) AS country_full
FROM serving WHERE city IS NOT NULL GROUP BY city
