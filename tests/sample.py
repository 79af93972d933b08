"""Hand-made sample rows; every row is invented for the tests.

The lines are one month (March 2025) of two companies plus one April line,
chosen so that each rule shows up: a check with two partners, a repeated
partner line, a null service, an unlisted category, a check id reused by
another company, a partner without a target, an unreadable date, a check
without a partner, and two lines with a null check id (one check).
"""

# check_id, company, year, month, day, date_text, category, qty, net, service
SAMPLE_LINES = [
    ("1", "A", 2025, 3, 3, "2025-03-03", "Laçador", 2.0, 200.00, 20.00),
    ("1", "A", 2025, 3, 3, "2025-03-03", "Bebidas", 3.0, 30.00, 3.00),
    ("1", "A", 2025, 3, 3, "2025-03-03", "Prime", 1.0, 150.00, 15.00),
    ("2", "A", 2025, 3, 9, "2025-03-09", "Laçador", 3.0, 270.00, 27.00),
    ("2", "A", 2025, 3, 9, "2025-03-09", "Laçador", 1.0, 90.00, None),
    ("2", "A", 2025, 3, 9, "2025-03-09", "Outros", 1.0, 10.00, 0.00),
    ("2", "B", 2025, 3, 16, "2025-03-16", "Souvenir", 1.0, 40.00, 0.00),
    ("3", "B", 2025, 3, 24, "2025-03-24", "Tche", 5.0, 400.00, 40.00),
    ("3", "B", 2025, 3, 24, "n/d", "Cozinha", 2.0, 60.00, 6.00),
    ("4", "B", 2025, 3, 31, "2025-03-31", "Extras", 1.0, 25.00, 2.50),
    (None, "A", 2025, 3, 8, "2025-03-08", "Prime", 2.0, 300.00, 30.00),
    (None, "A", 2025, 3, 15, "2025-03-15", "Bebidas", 1.0, 12.00, 2.00),
    ("1", "A", 2025, 4, 3, "2025-04-03", "Laçador", 9.0, 900.00, 90.00),
]

# company, year, month_name, day, category, target (raw text)
SAMPLE_TARGETS = [
    ("A", 2025, "Março", 3, "Laçador", "2"),
    ("A", 2025, "Março", 10, "Laçador", "4.2"),
    ("A", 2025, "Março", 23, "Laçador", "n/d"),
    ("A", 2025, "Março", 32, "Laçador", "50"),
    ("A", 2025, "Março", 8, "Prime", "3.01"),
    ("B", 2025, "Março", 16, "Prime", "1"),
    ("A", 2025, "Março", 31, "Venda própria", "10"),
    ("A", 2025, "Março", 3, "Bebidas", "99"),
    ("A", 2025, "Abril", 10, "Laçador", "5"),
]
