"""Feature specification shared by training and scoring.

The column names are those of the intake and request tables; the catalog table
(feature_catalog) carries defaults, bounds and labels at run time.
"""

# The 30 model features in canonical (catalog) order.
FEATURES = [
    "age", "sexual_partners", "first_intercourse", "pregnancies", "smokes",
    "smokes_years", "smokes_packs_year", "hormonal_contraceptives",
    "hormonal_contraceptives_years", "iud", "iud_years", "stds", "stds_number",
    "stds_diagnoses", "stds_condylomatosis", "stds_cervical_condylomatosis",
    "stds_vaginal_condylomatosis", "stds_vulvo_perineal_condylomatosis",
    "stds_syphilis", "stds_pelvic_inflammatory_disease", "stds_genital_herpes",
    "stds_molluscum_contagiosum", "stds_aids", "stds_hiv", "stds_hepatitis_b",
    "stds_hpv", "dx_cancer", "dx_cin", "dx_hpv", "dx",
]

# The 10 numeric (non yes/no) features; the other 20 are yes/no flags.
NUMERIC_FEATURES = [
    "age", "sexual_partners", "first_intercourse", "pregnancies", "smokes_years",
    "smokes_packs_year", "hormonal_contraceptives_years", "iud_years",
    "stds_number", "stds_diagnoses",
]
FLAG_FEATURES = [f for f in FEATURES if f not in NUMERIC_FEATURES]

LABEL = "biopsy"
MISSING_TOKEN = "?"

# Sweep grid and selection floors used when a run does not say otherwise.
DEFAULT_THRESHOLDS = [0.30, 0.35, 0.40, 0.45, 0.50, 0.55]
DEFAULT_FLOORS = [0.65, 0.55]
# The threshold slider of the scoring form: 0.10 to 0.90 in steps of 0.05.
SLIDER_THRESHOLDS = [round(0.10 + 0.05 * i, 2) for i in range(17)]

# Scoring: default decision threshold and the fixed high-risk cut.
DEFAULT_THRESHOLD = 0.35
HIGH_CUT = 0.60
BAND_LOW, BAND_MODERATE, BAND_HIGH = "Low Risk", "Moderate Risk", "High Risk"

# Model families in sweep order (model_order 0..4).
MODEL_ORDER = ["logistic_regression", "random_forest", "extra_trees", "svm", "gradient_boosting"]

TEST_FRACTION = 0.2
SEED = 42
MIN_FEATURES = 4
MIN_CLASS_ROWS = 2
