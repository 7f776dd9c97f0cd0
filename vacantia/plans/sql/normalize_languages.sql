-- Required languages reduced to distinct ISO 639-1 codes by the legacy two-letter rule.
WITH iso AS (SELECT unnest(['aa','ab','ae','af','ak','am','an','ar','as','av','ay','az','ba','be','bg','bi','bm','bn','bo',
  'br','bs','ca','ce','ch','co','cr','cs','cu','cv','cy','da','de','dv','dz','ee','el','en','eo','es','et','eu','fa','ff',
  'fi','fj','fo','fr','fy','ga','gd','gl','gn','gu','gv','ha','he','hi','ho','hr','ht','hu','hy','hz','ia','id','ie','ig',
  'ii','ik','io','is','it','iu','ja','jv','ka','kg','ki','kj','kk','kl','km','kn','ko','kr','ks','ku','kv','kw','ky','la','lb',
  'lg','li','ln','lo','lt','lu','lv','mg','mh','mi','mk','ml','mn','mr','ms','mt','my','na','nb','nd','ne','ng','nl','nn',
  'no','nr','nv','ny','oc','oj','om','or','os','pa','pi','pl','ps','pt','qu','rm','rn','ro','ru','rw','sa','sc','sd','se',
  'sg','si','sk','sl','sm','sn','so','sq','sr','ss','st','su','sv','sw','ta','te','tg','th','ti','tk','tl','tn','to','tr',
  'ts','tt','tw','ty','ug','uk','ur','uz','ve','vi','vo','wa','wo','xh','yi','yo','za','zh','zu']) AS code),
r AS (SELECT row_number() OVER () AS rid, id_offer, collected_at, offer_languages FROM silver_requirements),
e AS (
  SELECT rid, CASE left(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 2)
           WHEN 'sp' THEN 'es' WHEN 'po' THEN 'pt' WHEN 'ge' THEN 'de'
           ELSE left(lower(regexp_replace(x, '^\s+|\s+$', '', 'g')), 2) END AS code
  FROM r, unnest(r.offer_languages) AS t(x)
  WHERE x IS NOT NULL
    AND lower(regexp_replace(x, '^\s+|\s+$', '', 'g')) NOT IN ('', 'none', 'null', 'unknown', 'python', '.net', 'dotnet', 'java', 'sql')
    AND length(lower(regexp_replace(x, '^\s+|\s+$', '', 'g'))) >= 2)
SELECT r.id_offer, r.collected_at,
       coalesce((SELECT list(DISTINCT e.code ORDER BY e.code) FROM e WHERE e.rid = r.rid AND e.code IN (SELECT code FROM iso)),
                []::VARCHAR[]) AS language_codes
FROM r
