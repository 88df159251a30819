"""Definitions of the 88 fixed features and the feature table schema, including extra features."""

import re

from pyspark.sql import DataFrame

from orbitherm.functions.sql import string_array
from orbitherm.sources.feeds import ANGLES, ORBIT_COLUMNS, TARGET

# Command groups to count.
COMMAND_GROUPS = """
    AXXX AAAA ASEQ ATTT APSF AMMM MOCS PENS PENE MPER MOCE MAPO SCMN AOOO ASSS AHHH ASXX
    AVVV ATMB PPNS PPNE APWF UPBS UPBE PDNS PDNE UDBS UDBE AACF OBCP ADMC Trig DISA
""".split()

# Command group pairs to flag when they occur in the same bin.
COMMAND_PAIRS = [
    ("AMMM", "ATTT"),
    ("APSF", "ATTT"),
    ("AMMM", "APSF"),
    ("AAAA", "ATTT"),
    ("ASSS", "ATTT"),
]

# Keywords to match in event descriptions.
EVENT_KEYWORDS = """
    LOS AOS
    PHO_PENUMBRA_START PHO_PENUMBRA_END PHO_UMBRA_START PHO_UMBRA_END
    MAR_PENUMBRA_START MAR_PENUMBRA_END MAR_UMBRA_START MAR_UMBRA_END
    OCC_PHOBOS_START OCC_PHOBOS_END OCC_DEIMOS_START OCC_DEIMOS_END
    DEI_PENUMBRA_START DEI_PENUMBRA_END
    ASCEND DESCEND PERICENTER APOCENTER
""".split()

# Pointing types to count.
POINTING_TYPES = """
    EARTH SLEW ACROSS_TRACK MAINTENANCE NADIR INERTIAL RADIO_SCIENCE WARMUP D1PVMC
    SPECULAR D4PNPO D3POCM D2PLND D7PLTS D8PLTP D5PPHB SPOT D9PSPO
""".split()

ENERGIES = tuple(f"energy_received_{angle}" for angle in ANGLES)

# The 76 counts are stored as three arrays: a feed's counts are always filled and moved together.
COMMANDS = "dmop_group_counts"
EVENTS = "evtf_keyword_counts"
POINTINGS = "ftl_pointing_counts"
ARRAY_FEATURES = {
    COMMANDS: [f"cmd_{group}".lower() for group in COMMAND_GROUPS]
    + [f"pair_{a}_{b}".lower() for a, b in COMMAND_PAIRS],
    EVENTS: [f"evt_{keyword}".lower() for keyword in EVENT_KEYWORDS],
    POINTINGS: [f"is_{pointing_type}".lower() for pointing_type in POINTING_TYPES],
}

FEATURE_COLUMNS = (*ANGLES, *ENERGIES, *ARRAY_FEATURES, *ORBIT_COLUMNS)
VALUE_COLUMNS = (*FEATURE_COLUMNS, TARGET)
FEATURES = tuple(
    name for column in FEATURE_COLUMNS for name in ARRAY_FEATURES.get(column, [column])
)

TABLE_SCHEMA = "craft_id bigint, split string, bin_start timestamp_ntz, " + ", ".join(
    f"{name} {'array<bigint>' if name in ARRAY_FEATURES else 'double'}"
    for name in VALUE_COLUMNS
)

# A feed may provide extra features as columns `further_0`, `further_1` and so on, numbered across
# all feeds. The feature table packs them into one additional array column.
EXTRA_FEATURES = "further_features"

_EXTRA_COLUMN_PATTERN = re.compile(r"further_(\d+)")

_ARRAY_ELEMENT_EXPRS = {
    name: f"{column}[{index}]"
    for column, names in ARRAY_FEATURES.items()
    for index, name in enumerate(names)
}


def feature(name: str) -> str:
    """Return the SQL expression that reads one feature from the feature table."""
    return _ARRAY_ELEMENT_EXPRS.get(name, name)


def extra_column_name(index: int) -> str:
    return f"further_{index}"


def extra_columns(df: DataFrame) -> list[str]:
    """Return the names of the extra features that `df` has values or totals for, in index order."""
    matches = filter(None, map(_EXTRA_COLUMN_PATTERN.match, df.columns))
    return [
        extra_column_name(index)
        for index in sorted({int(match[1]) for match in matches})
    ]


def feature_vector(include_extra: bool = False) -> str:
    """Return SQL for an array of doubles holding `FEATURES`, then optionally the extra features."""
    array_exprs = [
        f"CAST({name} AS array<double>)" if name in ARRAY_FEATURES else f"array({name})"
        for name in FEATURE_COLUMNS
    ]
    return f"concat({', '.join(array_exprs + [EXTRA_FEATURES] * include_extra)})"


def vector_columns(vector: str) -> list[str]:
    """Return select expressions that split a `feature_vector` back into feature columns."""
    return [
        (
            f"slice({vector}, {FEATURES.index(ARRAY_FEATURES[name][0]) + 1}, {len(ARRAY_FEATURES[name])}) AS {name}"
            if name in ARRAY_FEATURES
            else f"{vector}[{FEATURES.index(name)}] AS {name}"
        )
        for name in FEATURE_COLUMNS
    ]


def explode_features() -> str:
    """Return a select expression that explodes the features into (`feature_no`, `value`) rows."""
    return f"posexplode({feature_vector()}) AS (feature_no, value)"


def feature_name(index_expr: str = "feature_no") -> str:
    """Return SQL for the name of the feature at the given vector index."""
    return f"nvl2({index_expr}, {string_array(FEATURES)}[{index_expr}], NULL)"


def unpack_array_features(df: DataFrame) -> DataFrame:
    """Flatten the count arrays into one named column per element."""
    names = [
        name for column in df.columns for name in ARRAY_FEATURES.get(column, [column])
    ]
    return df.selectExpr(*[f"{feature(name)} AS {name}" for name in names])
