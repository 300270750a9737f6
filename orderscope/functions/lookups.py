"""Fixed lookup values used by dimensions and labels.

These are small, closed domains (27 states, 5 payment codes, 7 weekdays),
so joining them is always a broadcast of a proven-small table.
"""

from __future__ import annotations

# Brazilian states: code, official name, macro-region, and a representative
# point inside the state (its capital), as (lat, lng).
STATES: tuple[tuple[str, str, str, float, float], ...] = (
    ("AC", "Acre", "Norte", -9.97, -67.81),
    ("AL", "Alagoas", "Nordeste", -9.67, -35.74),
    ("AP", "Amapá", "Norte", 0.03, -51.07),
    ("AM", "Amazonas", "Norte", -3.12, -60.02),
    ("BA", "Bahia", "Nordeste", -12.97, -38.50),
    ("CE", "Ceará", "Nordeste", -3.73, -38.53),
    ("DF", "Distrito Federal", "Centro-Oeste", -15.79, -47.88),
    ("ES", "Espírito Santo", "Sudeste", -20.32, -40.34),
    ("GO", "Goiás", "Centro-Oeste", -16.68, -49.25),
    ("MA", "Maranhão", "Nordeste", -2.53, -44.30),
    ("MT", "Mato Grosso", "Centro-Oeste", -15.60, -56.10),
    ("MS", "Mato Grosso do Sul", "Centro-Oeste", -20.47, -54.62),
    ("MG", "Minas Gerais", "Sudeste", -19.92, -43.94),
    ("PA", "Pará", "Norte", -1.46, -48.50),
    ("PB", "Paraíba", "Nordeste", -7.12, -34.86),
    ("PR", "Paraná", "Sul", -25.43, -49.27),
    ("PE", "Pernambuco", "Nordeste", -8.05, -34.88),
    ("PI", "Piauí", "Nordeste", -5.09, -42.80),
    ("RJ", "Rio de Janeiro", "Sudeste", -22.91, -43.17),
    ("RN", "Rio Grande do Norte", "Nordeste", -5.79, -35.21),
    ("RS", "Rio Grande do Sul", "Sul", -30.03, -51.23),
    ("RO", "Rondônia", "Norte", -8.76, -63.90),
    ("RR", "Roraima", "Norte", 2.82, -60.67),
    ("SC", "Santa Catarina", "Sul", -27.60, -48.55),
    ("SP", "São Paulo", "Sudeste", -23.55, -46.63),
    ("SE", "Sergipe", "Nordeste", -10.91, -37.07),
    ("TO", "Tocantins", "Norte", -10.18, -48.33),
)

UNKNOWN_REGION = "other"

# Readable descriptions of the payment type codes.
PAYMENT_DESCRIPTIONS: dict[str, str] = {
    "credit_card": "Credit card",
    "boleto": "Boleto (bank slip)",
    "voucher": "Voucher",
    "debit_card": "Debit card",
    "not_defined": "Not defined",
}

# Shopping segments: the first rule with a substring hit in the lower-cased
# category name wins; no hit (or NULL) gives OTHER_SEGMENT.
SEGMENT_RULES: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("home", ("furniture", "bed_bath", "home", "house", "kitchen", "garden", "office_furn",
              "moveis", "decor", "construction_tools_garden")),
    ("tech", ("electronics", "computer", "telephony", "tablet", "pc", "audio", "tv", "console",
              "games", "informatica", "tech")),
    ("fashion", ("fashion", "health_beauty", "perfum", "watches", "luggage", "shoes", "bags")),
    ("leisure", ("sports", "leisure", "toys", "books", "cds", "music", "art", "cine", "party")),
    ("food", ("food", "drink")),
    ("baby", ("baby", "diaper")),
    ("tools", ("construction", "tools", "industry", "industria")),
)
OTHER_SEGMENT = "other"

# Short weekday labels, 0 = Sunday.
WEEKDAY_SHORT = ("Sun", "Mon", "Tue", "Wed", "Thu", "Fri", "Sat")
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")
MONTH_NAMES = ("January", "February", "March", "April", "May", "June", "July", "August",
               "September", "October", "November", "December")

# Upper edges (inclusive) of delay bands 1..6 in days; band 7 is everything
# above the last edge and a missing delay.
DELAY_BAND_EDGES = (-15, -7, -1, 0, 7, 15)
DELAY_BAND_LABELS = (
    "15+ days early",
    "7 to 15 days early",
    "1 to 7 days early",
    "up to 1 day early or on time",
    "up to 7 days late",
    "7 to 15 days late",
    "over 15 days late or unknown",
)

# Traffic-light targets: (green up to, amber up to) for rates where lower is
# better; (green from, amber from) for the mean score.
LATE_RATE_TARGETS = (0.08, 0.12)
BAD_REVIEW_TARGETS = (0.25, 0.30)
SCORE_TARGETS = (4.2, 3.8)

# Effect-size magnitude cut points (strictly below each cut -> that label).
CLIFF_CUTS = ((0.147, "negligible"), (0.33, "small"), (0.474, "medium"))
ETA_SQUARED_CUTS = ((0.06, "small"), (0.14, "medium"))
CORRELATION_CUTS = ((0.1, "negligible"), (0.3, "small"), (0.5, "medium"))
