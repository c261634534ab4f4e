"""Schema and domain constants for vehicle listings.

Dealer exports are in French: *concession* means dealer, *etat* condition, *Neuf* new,
*Occasion* used and *year_immat* registration year.
"""

from datetime import date

LISTING_COLUMNS = (
    "listing_id",
    "sale_date",
    "concession_id",
    "group_id",
    "model_id",
    "brand",
    "model",
    "version",
    "segment",
    "year_immat",
    "km",
    "energy",
    "etat",
    "price",
    "nb_photos",
)
INTEGER_COLUMNS = ("year_immat", "km", "price", "nb_photos")

# The valid values of `etat`, best first.
CONDITIONS = ("Neuf", "Occasion - Excellent", "Occasion - Bon", "Occasion - Correct")
# The valid values of `energy`.
ENERGIES = ("Essence", "Diesel", "Hybride", "Électrique", "GPL", "Essence + GPL")

# SQL predicates that classify listings in reports. A null condition is neither new nor used.
IS_NEW = "etat = 'Neuf'"
IS_USED = "etat != 'Neuf'"
IS_ELECTRIC = "energy = 'Électrique'"
IS_HYBRID = "energy = 'Hybride'"
IS_COMBUSTION = "energy IN ('Essence', 'Diesel', 'GPL', 'Essence + GPL')"

# Date range of the listing history, and the default range of the calendar.
HISTORY_START = date(2025, 10, 1)
HISTORY_END = date(2025, 12, 31)
LATEST_REGISTRATION_YEAR = 2026


def listing_schema(**type_overrides: str) -> str:
    """Return the listing schema as a DDL string. Columns not in `type_overrides` default to string."""
    return ", ".join(
        f"{name} {type_overrides.get(name, 'string')}" for name in LISTING_COLUMNS
    )
