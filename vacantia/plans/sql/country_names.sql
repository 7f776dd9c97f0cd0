-- Each silver offer's location country and its short name.
WITH country_alias AS (SELECT alias, min(name) AS name FROM lookup_entries WHERE kind = 'country' GROUP BY alias)
SELECT o.id_offer, l.country, ca.name AS country_full
FROM silver_offers o
LEFT JOIN silver_locations l ON l.id_location = o.id_location
LEFT JOIN country_alias ca ON ca.alias = l.country
