-- Each company's contacts by confidence (NULL first, then descending), then e-mail.
SELECT id_company,
       list({'email': email, 'confidence': confidence, 'explanation': explanation}
            ORDER BY confidence DESC NULLS FIRST, email ASC) AS company_mails,
       count(*) AS n_mails
FROM silver_contacts GROUP BY id_company
