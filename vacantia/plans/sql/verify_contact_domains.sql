-- Contacts whose address contains the company's name reduced to a-z.
WITH j AS (
  SELECT c.email, k.company_name, regexp_replace(lower(k.company_name), '[^a-z]', '', 'g') AS simple
  FROM silver_contacts c JOIN silver_companies k ON k.id_company = c.id_company)
SELECT email, company_name, (length(simple) > 0 AND contains(lower(email), simple)) AS kept FROM j
