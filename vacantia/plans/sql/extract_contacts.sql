-- (company, e-mail) pairs found in offer descriptions, by role, with the number of offers showing them.
WITH found AS (
  SELECT DISTINCT row_id, company, lower(m) AS email FROM (
    SELECT row_number() OVER () AS row_id, company,
           unnest(regexp_extract_all(coalesce(offer_description, ''), '[A-Za-z0-9._%+-]+@(?:[A-Za-z0-9-]+\.)+[A-Za-z]{2,}')) AS m
    FROM bronze_offers WHERE company IS NOT NULL)),
roles AS (
SELECT company, email,
  CASE WHEN regexp_matches(email, '^(rrhh|talento|recruiting|jobs|empleo|seleccion)') THEN 'recruiting'
       WHEN regexp_matches(email, '^(cto|tech|dev|it)') THEN 'technical'
       WHEN regexp_matches(email, '^(info|contacto|hola)') THEN 'generic' ELSE 'other' END AS role,
  count(*) AS n_offers
FROM found GROUP BY company, email),
ranged AS (
  SELECT *, CASE role WHEN 'recruiting' THEN 0.8 WHEN 'technical' THEN 0.6 WHEN 'generic' THEN 0.3 ELSE 0.1 END AS lo
  FROM roles)
SELECT company, email, role, n_offers, round(lo + 0.2 * least(1.0, log10(n_offers) / 2), 4) AS confidence
FROM ranged
