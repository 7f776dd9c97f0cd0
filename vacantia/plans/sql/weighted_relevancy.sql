-- Weighted mean of the available sub-scores, rounded half up to 2 decimals.
SELECT id_offer, collected_at,
  CAST(round(CAST(
    (coalesce(score_skills * 0.25, 0) + coalesce(score_job * 0.20, 0) + coalesce(score_language * 0.20, 0)
     + coalesce(score_seniority * 0.15, 0) + coalesce(score_location * 0.15, 0) + coalesce(score_company * 0.03, 0)
     + coalesce(score_work_mode * 0.02, 0))
    / nullif((CASE WHEN score_skills IS NULL THEN 0 ELSE 0.25 END) + (CASE WHEN score_job IS NULL THEN 0 ELSE 0.20 END)
     + (CASE WHEN score_language IS NULL THEN 0 ELSE 0.20 END) + (CASE WHEN score_seniority IS NULL THEN 0 ELSE 0.15 END)
     + (CASE WHEN score_location IS NULL THEN 0 ELSE 0.15 END) + (CASE WHEN score_company IS NULL THEN 0 ELSE 0.03 END)
     + (CASE WHEN score_work_mode IS NULL THEN 0 ELSE 0.02 END), 0)
  AS DECIMAL(38, 12)), 2) AS DOUBLE) AS score_total
FROM silver_relevancy
