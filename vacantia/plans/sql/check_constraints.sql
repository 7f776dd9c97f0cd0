SELECT 'silver_companies' AS table_name, 'unique' AS kind, 'company_name' AS column_names, count(*) AS n_rows,
       count(*) FILTER (WHERE company_name IS NOT NULL AND copies > 1) AS n_broken
FROM (SELECT *, count(*) OVER (PARTITION BY company_name) AS copies FROM silver_companies)
UNION ALL
SELECT 'silver_locations' AS table_name, 'unique' AS kind, 'id_company, city, country' AS column_names, count(*) AS n_rows,
       count(*) FILTER (WHERE id_company IS NOT NULL AND city IS NOT NULL AND country IS NOT NULL AND copies > 1) AS n_broken
FROM (SELECT *, count(*) OVER (PARTITION BY id_company, city, country) AS copies FROM silver_locations)
UNION ALL
SELECT 'silver_contacts' AS table_name, 'unique' AS kind, 'email' AS column_names, count(*) AS n_rows,
       count(*) FILTER (WHERE email IS NOT NULL AND copies > 1) AS n_broken
FROM (SELECT *, count(*) OVER (PARTITION BY email) AS copies FROM silver_contacts)
UNION ALL
SELECT 'silver_offers' AS table_name, 'unique' AS kind, 'id_offer' AS column_names, count(*) AS n_rows,
       count(*) FILTER (WHERE id_offer IS NOT NULL AND copies > 1) AS n_broken
FROM (SELECT *, count(*) OVER (PARTITION BY id_offer) AS copies FROM silver_offers)
UNION ALL
SELECT 'silver_offers' AS table_name, 'unique' AS kind, 'offer_url' AS column_names, count(*) AS n_rows,
       count(*) FILTER (WHERE offer_url IS NOT NULL AND copies > 1) AS n_broken
FROM (SELECT *, count(*) OVER (PARTITION BY offer_url) AS copies FROM silver_offers)
UNION ALL
SELECT 'silver_requirements' AS table_name, 'unique' AS kind, 'id_offer' AS column_names, count(*) AS n_rows,
       count(*) FILTER (WHERE id_offer IS NOT NULL AND copies > 1) AS n_broken
FROM (SELECT *, count(*) OVER (PARTITION BY id_offer) AS copies FROM silver_requirements)
UNION ALL
SELECT 'silver_relevancy' AS table_name, 'unique' AS kind, 'id_offer' AS column_names, count(*) AS n_rows,
       count(*) FILTER (WHERE id_offer IS NOT NULL AND copies > 1) AS n_broken
FROM (SELECT *, count(*) OVER (PARTITION BY id_offer) AS copies FROM silver_relevancy)
UNION ALL
SELECT 'silver_locations' AS table_name, 'reference' AS kind, 'id_company' AS column_names, count(*) AS n_rows,
       count(id_company) - count(known) AS n_broken
FROM silver_locations LEFT JOIN (SELECT DISTINCT id_company AS known FROM silver_companies) ON id_company = known
UNION ALL
SELECT 'silver_contacts' AS table_name, 'reference' AS kind, 'id_company' AS column_names, count(*) AS n_rows,
       count(id_company) - count(known) AS n_broken
FROM silver_contacts LEFT JOIN (SELECT DISTINCT id_company AS known FROM silver_companies) ON id_company = known
UNION ALL
SELECT 'silver_offers' AS table_name, 'reference' AS kind, 'id_company' AS column_names, count(*) AS n_rows,
       count(id_company) - count(known) AS n_broken
FROM silver_offers LEFT JOIN (SELECT DISTINCT id_company AS known FROM silver_companies) ON id_company = known
UNION ALL
SELECT 'silver_contacts' AS table_name, 'reference' AS kind, 'id_location' AS column_names, count(*) AS n_rows,
       count(id_location) - count(known) AS n_broken
FROM silver_contacts LEFT JOIN (SELECT DISTINCT id_location AS known FROM silver_locations) ON id_location = known
UNION ALL
SELECT 'silver_offers' AS table_name, 'reference' AS kind, 'id_location' AS column_names, count(*) AS n_rows,
       count(id_location) - count(known) AS n_broken
FROM silver_offers LEFT JOIN (SELECT DISTINCT id_location AS known FROM silver_locations) ON id_location = known
UNION ALL
SELECT 'silver_requirements' AS table_name, 'reference' AS kind, 'id_offer' AS column_names, count(*) AS n_rows,
       count(id_offer) - count(known) AS n_broken
FROM silver_requirements LEFT JOIN (SELECT DISTINCT id_offer AS known FROM silver_offers) ON id_offer = known
UNION ALL
SELECT 'silver_relevancy' AS table_name, 'reference' AS kind, 'id_offer' AS column_names, count(*) AS n_rows,
       count(id_offer) - count(known) AS n_broken
FROM silver_relevancy LEFT JOIN (SELECT DISTINCT id_offer AS known FROM silver_offers) ON id_offer = known
UNION ALL
SELECT 'silver_relevancy' AS table_name, 'reference' AS kind, 'id_prompt' AS column_names, count(*) AS n_rows,
       count(id_prompt) - count(known) AS n_broken
FROM silver_relevancy LEFT JOIN (SELECT DISTINCT id_prompt AS known FROM user_profiles) ON id_prompt = known
UNION ALL
SELECT 'silver_offers' AS table_name, 'required' AS kind, 'api_source' AS column_names, count(*) AS n_rows,
       count(*) - count(api_source) AS n_broken
FROM silver_offers
