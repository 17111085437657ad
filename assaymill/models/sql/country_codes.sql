-- The accepted spellings of each country code.
SELECT code, unnest(string_split(code || '|' || others, '|')) AS spelling
FROM (VALUES
    ('US', 'USA|U.S.|U.S.A.|UNITED STATES|UNITED STATES OF AMERICA'),
    ('CA', 'CAN|CANADA'),
    ('BR', 'BRA|BRAZIL|BRASIL'),
    ('KR', 'SOUTH KOREA|KOREA, REPUBLIC OF|REPUBLIC OF KOREA'),
    ('IT', 'ITA|ITALY|ITALIA'),
    ('FR', 'FRA|FRANCE'),
    ('DE', 'DEU|GERMANY|DEUTSCHLAND'),
    ('ES', 'ESP|SPAIN|ESPANA'),
    ('PL', 'POL|POLAND|POLSKA'),
    ('GH', 'GHA|GHANA'),
    ('NG', 'NGA|NIGERIA')
) AS countries (code, others)
