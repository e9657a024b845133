"""Domain constants for the study: column names, cohort, categories and random seed."""

ENTITY = "entity_id"
CELL = (ENTITY, "category")

SUBJECTS = (
    "score_science",
    "score_humanities",
    "score_language",
    "score_math",
    "score_essay",
)
TARGET = "score_overall"
SCORES = (*SUBJECTS, TARGET)

# Minimum and maximum age of candidates in the cohort, both inclusive.
COHORT_AGES = (15, 19)

EDUCATION = "Educação"
HEALTH = "Saúde"

# Budget categories shown by default, mapped to their names in wide-format reports.
DEFAULT_CATEGORIES = {
    "Educação": "education",
    "Saúde": "health",
    "Urbanismo": "urbanism",
    "Assistência Social": "welfare",
    "Cultura": "culture",
    "Administração": "administration",
    "Saneamento Básico": "sanitation",
}

# Features are named "<category>_per_capita", and "scaled_<feature>" after scaling.
FEATURE_SUFFIX = "_per_capita"
SCALED_PREFIX = "scaled_"

# Features protected from collinearity pruning because they are the focus of the study.
PROTECTED_FEATURES = ("Saúde_per_capita", "Educação_per_capita")

SEED = 42
