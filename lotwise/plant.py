"""Plant domain constants: stages, dosage forms, targets and limits."""

from datetime import date
from decimal import Decimal

WET_GRANULATION = "wet_granulation"
DRY_BLENDING = "dry_blending"
COMPRESSION = "compression"
COATING = "coating"
ENCAPSULATION = "encapsulation"

# Process stages, in report order.
STAGES = (WET_GRANULATION, DRY_BLENDING, COMPRESSION, COATING, ENCAPSULATION)
# Granulation is weighed together with blending, so it has no yield of its own.
YIELD_STAGES = (DRY_BLENDING, COMPRESSION, COATING, ENCAPSULATION)
# Stages that turn a blend into countable units.
FINISHING_STAGES = (COMPRESSION, ENCAPSULATION, COATING)
# Maps each transition name to its (from, to) stages.
STAGE_TRANSITIONS = {
    "blend_to_compression": (DRY_BLENDING, COMPRESSION),
    "compression_to_coating": (COMPRESSION, COATING),
    "blend_to_encapsulation": (DRY_BLENDING, ENCAPSULATION),
}

# Allowed dosage forms, in report order. Sheets must use these spellings.
DOSAGE_FORMS = (
    "CAPSULE",
    "FILM-COATED TABLET",
    "TABLET",
    "SUSTAINED-RELEASE TABLET",
    "EXTENDED RELEASE TABLET",
    "BILAYER TABLET",
    "ENTERIC-COATED TABLET",
    "MODIFIED RELEASE TABLET",
)
CAPSULE = "CAPSULE"
UNCOATED_TABLETS = ("TABLET", "BILAYER TABLET")
TABLETS = tuple(form for form in DOSAGE_FORMS if form != CAPSULE)
COATED_TABLETS = tuple(form for form in TABLETS if form not in UNCOATED_TABLETS)

# Maps each stage to its standard yield target, in percent, and the dosage forms it applies to.
STANDARD_TARGETS = {
    DRY_BLENDING: (98, DOSAGE_FORMS),
    COMPRESSION: (97, TABLETS),
    COATING: (96, COATED_TABLETS),
    ENCAPSULATION: (97, (CAPSULE,)),
}

# Finishing stage statuses.
DONE = "DONE"
NOT_REQUIRED = "NOT REQUIRED"
PROCESSED_OUTSIDE = "PROCESSED OUTSIDE"

# Sources of a yield value.
RECORDED = "RECORDED"
DERIVED = "DERIVED"
IMPUTED = "IMPUTED"

# Warehouse constraints. All bounds are inclusive.
CALENDAR_START = date(2023, 1, 1)
CALENDAR_END = date(2030, 12, 31)
MAX_UNITS = 9_999_999_999
MAX_YIELD = 1.5
MAX_CODE_LENGTH = 50
MAX_NAME_LENGTH = 255

# Report defaults.
REPORT_YEAR = 2025
SLA_DAYS = 21
LOW_YIELD = Decimal("0.96")
# Train/test split: models are trained on data before this date and evaluated on data on or after it.
FORECAST_FROM = date(2025, 7, 1)
