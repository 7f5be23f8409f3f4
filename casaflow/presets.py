"""Domain constants of the listing site and the buyer's rules, in one place.

Jobs take these as parameter defaults; callers can pass their own.
"""

# Central districts named in titles, matched on the lower-cased title.
CENTRAL_DISTRICTS = ("horea", "central", "centru", "andrei muresanu", "gruia")
# A title containing this word is semi-central and never central.
SEMICENTRAL = "semicentral"

# Outlying localities the buyer rules out, matched case-sensitively in the URL.
EXCLUDED_LOCALITIES = ("baciu", "apahida", "floresti", "becas", "exterior", "sopor", "sannicoara")

# Layout (compartments) levels of the typed cleaning, in order; 'vagon' is
# recoded first.
TYPED_LAYOUT_LEVELS = ("decomandat", "circular", "semidecomandat", "nedecomandat")
TYPED_LAYOUT_RECODE = {"vagon": "nedecomandat"}

# Layout levels of the statistical cleaning; 'circular' is folded into
# 'semidecomandat' there.
LAYOUT_LEVELS = ("decomandat", "semidecomandat", "nedecomandat")
LAYOUT_RECODE = {"vagon": "nedecomandat", "circular": "semidecomandat"}

# Comfort levels, best first.
COMFORT_LEVELS = ("lux", "1", "2", "3")

# Layout implied by a comfort level, and comfort implied by a layout.
LAYOUT_FROM_COMFORT = {"lux": "decomandat", "1": "decomandat", "2": "semidecomandat", "3": "nedecomandat"}
COMFORT_FROM_LAYOUT = {"decomandat": "1", "semidecomandat": "2", "nedecomandat": "3"}

# Building type labels.
TYPE_BLOCK = "bloc de apartamente"
TYPE_HOUSE = "casa/vila"
HOUSE_TYPE_CONSTANT = "Casa proprie"

# Plausibility bounds that keep missing values: (column, operator, bound).
PLAUSIBILITY_BOUNDS = (
    ("bathrooms", "<=", 6),
    ("kitchens", "<", 3),
    ("rooms", "<=", 15),
    ("construction_year", "<", 2022),
)

# Audit checks: (check name, column, lower bound that a value must exceed to be listed).
AUDIT_CHECKS = (
    ("kitchens", "kitchens", 2),
    ("bathrooms", "bathrooms", 2),
    ("rooms", "rooms", 2),
    ("balconies", "balconies", 2),
    ("construction_year", "construction_year", 2022),
)

# Constant fills, and columns filled with their global median.
CONSTANT_FILLS = {"bathrooms": 1, "kitchens": 1, "rooms": 1, "balconies": 0, "garages": 0, "parking_spots": 0,
                  "floor": 0}
MEDIAN_FILLS = ("built_area", "usable_area", "total_usable_area", "construction_year", "height")

# Buyer criteria of the shortlist.
MIN_USABLE_AREA = 60
MIN_CONSTRUCTION_YEAR = 2010
MAX_TOTAL_PRICE = 100000
MAX_FLOOR_POSITION = 3

# Weekly snapshots are taken on Tuesdays (Monday = 0).
SNAPSHOT_WEEKDAY = 1
DEFAULT_AS_OF = "2020-09-30"

# Listings looked up by default, and the minimum room count of that lookup.
LOOKUP_IDS = ("X00GJDGXS", "XDEZ7A0K1")
LOOKUP_MIN_ROOMS = 2

# Path segment after which a listing URL names its locality.
LOCALITY_MARKER = "/cluj-napoca/"
