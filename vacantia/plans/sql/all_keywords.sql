-- The four skill lists and alternative titles concatenated, and their distinct form.
WITH k AS (
  SELECT id_offer, collected_at,
         list_filter(coalesce(skills_languages, []::VARCHAR[]) || coalesce(skills_frameworks, []::VARCHAR[])
           || coalesce(skills_aptitudes, []::VARCHAR[]) || coalesce(skills_soft, []::VARCHAR[])
           || coalesce(alternative_job_titles, []::VARCHAR[]), lambda x: x IS NOT NULL) AS all_keywords
  FROM silver_requirements)
SELECT id_offer, collected_at, all_keywords,
       CASE WHEN len(all_keywords) > 0 THEN
         list_filter(all_keywords, lambda x, i: list_position(all_keywords, x) = i) END AS distinct_keywords
FROM k
