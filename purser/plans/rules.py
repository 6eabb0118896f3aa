"""Business rules and constants shared by the analyses. Changing a value here changes results."""

from purser.operators.impute import GroupFill
from purser.operators.profile import ValidationRule

# Valid port codes, sentinel values for an unknown port, and the port imputed by simple cleaning.
PORTS = ("C", "Q", "S")
UNKNOWN_PORTS = ("", "NA")
DEFAULT_PORT = "S"

# The age imputed by simple cleaning.
DEFAULT_AGE = 29.5

# Validation rules; each condition matches invalid values.
IMPOSSIBLE_VALUES = {
    "fare": ValidationRule("<=0", "fare <= 0"),
    "age": ValidationRule("<=0 or >100", "age <= 0 OR age > 100"),
    "sibsp": ValidationRule("<0", "sibsp < 0"),
    "parch": ValidationRule("<0", "parch < 0"),
}

# Grouped imputation: a zero fare is a sentinel for unknown, and an out-of-range age is treated as missing.
GROUP_FILLS = (
    GroupFill.for_sentinel("fare", ["pclass"]),
    GroupFill.for_range("age", ["pclass", "sex"], low=0, high=100),
)

# Age band labels, and the inclusive upper bound of each band except the last.
AGE_BANDS = ("Child", "Teen", "YoungAdult", "Adult", "Senior")
AGE_BREAKS = (12, 18, 35, 60)

# Names have the format "Surname, Title. Given names". The first pattern extracts the title; the second matches
# the whole name, so the title can be obtained by regex replacement.
TITLE_PATTERN = r"(?U),\s([^.]++)\."
WHOLE_NAME_PATTERN = r"\A.*, (.*?)\..*"

# Rare and foreign titles, keyed by the group they are recoded to.
TITLE_GROUPS = {
    "Miss": ("Mlle", "Ms"),
    "Mrs": ("Mme",),
    "Officer": ("Capt", "Col", "Major", "Dr", "Rev"),
    "Nobleman": ("Don", "Sir", "Jonkheer"),
    "Noblewoman": ("Lady", "Dona", "the Countess"),
}

# Categorical columns of the model-ready table and their levels. The first level is the baseline.
CATEGORY_LEVELS = {
    "sex": ("female", "male"),
    "embarked": PORTS,
    "pclass": ("1", "2", "3"),
    "title": ("Master", "Miss", "Mr", "Mrs", "Nobleman", "Noblewoman", "Officer"),
    "age_group": AGE_BANDS,
}

# Raw numeric columns, and the features that are standardized to z-scores.
MEASURES = ("age", "fare", "sibsp", "parch")
SCALED_FEATURES = ("age", "fare", "fare_w", "age_w", "family_size", "fare_per_person")

# Pair plot features, in panel order.
KEY_FEATURES = (
    "survived",
    "age",
    "fare",
    "family_size",
    "fare_per_person",
    "sex_male",
    "embarked_q",
    "embarked_s",
)

# The numeric pair plot features, whose skew and many ties call for rank-based statistics.
RANKED_FEATURES = ("survived", "age", "fare", "family_size", "fare_per_person")

# Predictors of the survival model. Those with a baseline are categorical; class is treated as numeric.
PREDICTORS = ("sex", "pclass", "age", "fare", "is_alone", "title")
BASELINES = {"sex": "female", "title": "Master"}

# Chart labels for categorical levels. Port names come from the ports table.
DISPLAY_LABELS = {
    "survived": {"0": "Died", "1": "Survived"},
    "pclass": {"1": "1st", "2": "2nd", "3": "3rd"},
    "sex": {"female": "Female", "male": "Male"},
}
