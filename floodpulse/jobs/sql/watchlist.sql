SELECT *
FROM (VALUES
    (1, 'A00', 'Cólera'),
    (2, 'B50', 'Malária por Plasmodium falciparum'),
    (3, 'B51', 'Malária por Plasmodium vivax'),
    (4, 'A27', 'Leptospirose'),
    (5, 'A01', 'Febre Tifoide')
) AS entries (urgency, prefix, disease)
