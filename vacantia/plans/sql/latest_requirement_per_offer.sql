-- The newest requirement row of each offer, with the offer's number of rows.
SELECT id_offer, collected_at, seniority, skills_languages, n_versions FROM (
  SELECT *, count(*) OVER (PARTITION BY id_offer) AS n_versions,
         row_number() OVER (PARTITION BY id_offer ORDER BY collected_at DESC, seniority ASC NULLS LAST,
           CAST(alternative_job_titles AS VARCHAR), CAST(offer_languages AS VARCHAR),
           CAST(skills_languages AS VARCHAR), CAST(skills_frameworks AS VARCHAR),
           CAST(skills_aptitudes AS VARCHAR), CAST(skills_soft AS VARCHAR)) AS rn
  FROM silver_requirements) WHERE rn = 1
