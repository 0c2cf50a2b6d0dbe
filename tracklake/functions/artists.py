r"""Parse the catalog's artist lists, stored as strings such as ``['Ada', "d'Or", 'a\xa0b']``.

A string that is not a well-formed list of quoted names is treated as a single artist.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lists.
_QUOTED_NAME_PATTERN = (
    r"""(?s:'[^'\\]*+(?:\\.[^'\\]*+)*+'|"[^"\\]*+(?:\\.[^"\\]*+)*+")"""
)
_LIST_PATTERN = rf"^\s*+\[\s*+(?:{_QUOTED_NAME_PATTERN}\s*+(?:,\s*+{_QUOTED_NAME_PATTERN}\s*+)*+)?\]\s*+\z"

# Surrogates and values above U+10FFFF are not valid characters, so those escapes are not decoded.
_CODE_POINT_PATTERN = (
    r"\\(?:x\p{XDigit}{2}"
    r"|(?:u|U0000)(?![dD][89a-fA-F])\p{XDigit}{4}"
    r"|U00(?:0[1-9a-fA-F]|10)\p{XDigit}{4})"
)
_SHORT_ESCAPE_PATTERN = r"""\\[\\'"nrt]"""
_TOKEN_PATTERN = rf"(?s){_CODE_POINT_PATTERN}|\\.|[^\\]+"


def _decode_token(piece: Column) -> Column:
    hex_digits = F.lpad(F.substring(piece, 3, 8), 8, "0")
    utf32_bytes = F.unhex(F.concat(F.lit("0000FEFF"), hex_digits))
    return (
        F.when(
            piece.rlike(_SHORT_ESCAPE_PATTERN),
            F.translate(F.substring(piece, 2, 1), "nrt", "\n\r\t"),
        )
        .when(piece.rlike(_CODE_POINT_PATTERN), F.decode(utf32_bytes, "UTF-32"))
        .otherwise(piece)
    )


def _unquote(quoted: Column) -> Column:
    name = quoted.substr(F.lit(2), F.length(quoted) - 2)
    tokens = F.transform(
        F.regexp_extract_all(name, F.lit(_TOKEN_PATTERN), 0), _decode_token
    )
    return F.when(quoted.contains("\\"), F.array_join(tokens, "")).otherwise(name)


def parse_artist_names(name: str) -> Column:
    """Parse the artist list in column ``name`` into an array of names, lead artist first."""
    text = F.col(name)
    names = F.transform(
        F.regexp_extract_all(text, F.lit(_QUOTED_NAME_PATTERN), 0), _unquote
    )
    return F.when(text.rlike(_LIST_PATTERN), names).otherwise(F.array(text))


def lead_artist(name: str) -> Column:
    """Return the first artist in the list, or null if the list is empty."""
    return F.get(parse_artist_names(name), 0)


def artist_count(name: str) -> Column:
    """Return the number of artists in the list. The result is never null."""
    text = F.col(name)
    return F.when(
        text.rlike(_LIST_PATTERN), F.regexp_count(text, F.lit(_QUOTED_NAME_PATTERN))
    ).otherwise(1)
