"""The codes used in the marketplace's exports."""

# Days are formatted as MMDD, without a year. The main sale is on 11 November.
SALE_DAY = "1111"

# Values of action_type. Each code is also the action's weight in popularity scores.
CLICK = 0
CART = 1
PURCHASE = 2
FAVOURITE = 3
ACTIONS = (CLICK, CART, PURCHASE, FAVOURITE)

# Values of age_range, by band.
AGE_BANDS = {
    "<18": (1,),
    "18-24": (2,),
    "25-29": (3,),
    "30-34": (4,),
    "35-39": (5,),
    "40-49": (6,),
    ">=50": (7, 8),
}
AGES = tuple(code for codes in AGE_BANDS.values() for code in codes)
UNDER_30 = (1, 2, 3)
UNDER_35 = (1, 2, 3, 4)

# Values of gender.
FEMALE = 0
MALE = 1
GENDER_NAMES = {"female": (FEMALE,), "male": (MALE,)}

# In the exports, each column has its own sentinel for unknown values. Cleaned profiles use UNKNOWN for both.
UNKNOWN_AGE = 0
UNKNOWN_GENDER = 2
UNKNOWN = -1
UNKNOWN_BAND = "unknown"

# Values of label.
ONE_TIME_BUYER = 0
REPEAT_BUYER = 1
LABELS = (ONE_TIME_BUYER, REPEAT_BUYER)
