"""Regex fast path for parsing the frames that make up nearly all of a healthy feed.

A *plain* frame is a flat trade object, optionally wrapped in an envelope, with no escapes or extra
whitespace and with field types that already match the contract. One regex validates and parses it
at a fifth of the cost of a JSON parse. All other frames fall back to the JSON parser, so the fast
path never affects validation results.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from tickloom.functions.columns import ColumnOrName, as_column, let, record
from tickloom.schemas import ENVELOPE_KEY, TIME_FIELDS, TRADE_FIELDS, TRADE_RECORD

_CHARACTER = r'[^"\\\x00-\x1f]'
_INTEGER = r"(?:0|[1-9]\d{0,17})"
_RESERVED_KEYS = "|".join([*TRADE_FIELDS, ENVELOPE_KEY])
_OTHER_MEMBER = (
    rf'(?!(?:{_RESERVED_KEYS})")\w++": ?(?:"{_CHARACTER}*+"|{_INTEGER}|true|false|null)'
)
_TRADE_MEMBERS = "|".join(
    (
        f'{name}": ?({_INTEGER})'
        if name in TIME_FIELDS
        else f'{name}": ?"({_CHARACTER}++)"'
    )
    for name in TRADE_FIELDS
)
# A repeated group captures its last match, consistent with how JSON parsing handles duplicate keys.
# The quantifiers are bounded because Java's regex engine recurses once per repetition.
_TRADE = rf'\{{(?:"(?:{_TRADE_MEMBERS}|{_OTHER_MEMBER})(?:, ?(?=")|(?=\}}))){{1,32}}\}}'
_FRAME = (
    rf'^(?:\{{(?:"{_OTHER_MEMBER}, ?){{0,8}}"{ENVELOPE_KEY}": ?{_TRADE}\}}|{_TRADE})\z'
)


def parse_plain_trade(text: ColumnOrName) -> Column:
    """Parse a plain frame into a struct of the six trade columns; return null for other frames."""
    num_fields = len(TRADE_FIELDS)
    backreferences = [
        f"${group}${group + num_fields}" for group in range(1, num_fields + 1)
    ]
    raw_values = F.split(
        F.regexp_replace(text, f"{_FRAME}|(?s).+", '"'.join(backreferences)), '"'
    )

    def cast_fields(values: Column) -> Column:
        columns = {
            f.name: F.get(values, i).cast(f.dataType)
            for i, f in enumerate(TRADE_RECORD)
        }
        return F.when(~F.array_contains(values, ""), record(**columns))

    return let(raw_values, cast_fields)


def normalize_frame_layout(text: ColumnOrName) -> Column:
    """Reduce a plain frame to its layout, preserving keys and JSON types.

    Strings are emptied and integers truncated to their first digit. Other frames are unchanged.
    """
    text = as_column(text)
    normalized = F.regexp_replace(text, r'(": ?)(?:(")[^"]*+|(\d)\d*+)', "$1$2$3")
    return F.when(text.rlike(_FRAME), normalized).otherwise(text)
