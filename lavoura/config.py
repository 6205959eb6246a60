"""Default parameters of the jobs.

Every job takes these as keyword arguments; the values here are the defaults the
crop-insurance analyses use.
"""

from __future__ import annotations

# Field values that the CSV reader treats as missing when they are the whole field
# (the tokens a pandas-style reader nulls at read time).
READ_NULL_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Cleaned (trimmed, upper-cased) texts that mean "no value".
CLEAN_NULL_TOKENS = ("", "-", "NAN", "NONE", "NULL", "<NA>", "N/A", "NA")

# Plausibility envelope of Brazilian coordinates, inclusive, in degrees.
LAT_MIN, LAT_MAX = -35.0, 6.0
LON_MIN, LON_MAX = -75.0, -30.0

# Policy years accepted as valid by the quality flag.
VALID_YEAR_MIN, VALID_YEAR_MAX = 2000, 2030

# Years of the complete-year market tables and of the partial year.
LAST_COMPLETE_YEAR = 2024
PARTIAL_YEAR = 2025

# Years of the spatial jobs and the label of their cumulative period.
SPATIAL_YEARS = (2020, 2021, 2022, 2023, 2024)
CUMULATIVE_PERIOD = "ACUM_2020_2024"

# HHI thresholds of the concentration classes.
HHI_MODERATE, HHI_HIGH = 1500.0, 2500.0
CONCENTRATION_CLASSES = ("BAIXA_CONCENTRACAO", "CONCENTRACAO_MODERADA", "ALTA_CONCENTRACAO")

# Municipal market-size bands by net premium (BRL).
SIZE_BANDS = ((100_000_000.0, "MUITO_ALTO"), (30_000_000.0, "ALTO"), (5_000_000.0, "MEDIO"))
SIZE_BAND_LOWEST = "BAIXO"

# The 22 agricultural crops of the municipal crop ranking (cleaned names).
ANALYSED_CROPS = (
    "SOJA", "MILHO 1ª SAFRA", "MILHO 2ª SAFRA", "TRIGO", "ARROZ", "CAFÉ", "MAÇÃ",
    "UVA", "TOMATE", "CEBOLA", "CANA-DE-AÇÚCAR", "FEIJÃO 1ª SAFRA", "FEIJÃO 2ª SAFRA",
    "FEIJÃO 3ª SAFRA", "SORGO", "ALGODÃO", "AMENDOIM", "BATATA", "CEVADA", "PÊSSEGO",
    "CAQUI", "AMEIXA",
)

# Crops of the exact-name grid layers, and of the canonical layers (coffee added).
LAYER_CROPS = ("SOJA", "MILHO 1ª SAFRA", "MILHO 2ª SAFRA", "MAÇÃ", "UVA")
CANONICAL_LAYER_CROPS = LAYER_CROPS + ("CAFÉ",)

# Insurers left out of the residual-market scenario.
EXCLUDED_INSURERS = ("CAMPO FORTE SEGUROS S.A.", "ALVORADA RURAL COMPANHIA DE SEGUROS")

# Report defaults: grid, period, competition crop and highlighted crops.
REPORT_GRADE = "h10"
REPORT_PERIOD = CUMULATIVE_PERIOD
COMPETITION_CROP = "SOJA"
REPORT_CROPS = CANONICAL_LAYER_CROPS
OTHER_INSURERS = "OUTRAS SEGURADORAS"
NO_INFORMATION = "SEM INFORMACAO"
OTHERS = "OUTROS"

# Placeholder insurer used in the pseudonymous policy id when the insurer is missing.
NO_INSURER = "SEM_SEGURADORA"

# Profiling: sample size per landed file and candidate encodings and delimiters.
SAMPLE_ROWS = 5000
ENCODINGS = ("utf-8-sig", "utf-8", "cp1252", "latin1")
DELIMITERS = (";", ",", "\t", "|")

# Spatial reference systems understood by the point projection.
GEOGRAPHIC_SRIDS = (4326, 4674)
POLYCONIC_SRID = 5880
WEB_MERCATOR_SRID = 3857
