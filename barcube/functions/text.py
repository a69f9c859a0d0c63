"""SQL expressions for cleaning string columns."""

import string

# Every code point with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def literal(text: str) -> str:
    """Quote `text` as a SQL string literal, escaped to prevent Spark's `${variable}` substitution."""
    return (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{") + "'"
    )


def trim_whitespace(text: str) -> str:
    return f"btrim({text}, {literal(WHITE_SPACE)})"


def has_text(text: str) -> str:
    """Check that `text` is not null or blank, with a fast path for a visible ASCII first character."""
    return f"({text} IS NOT NULL AND ({text} >= '!' AND {text} <= '~' OR {trim_whitespace(text)} <> ''))"


def trim_to_null(text: str) -> str:
    """Trim whitespace, returning null if the result is empty."""
    return f"nullif({trim_whitespace(text)}, '')"


def upper_case(text: str) -> str:
    """Convert to uppercase, with an ASCII fast path that saves each JVM seconds of loading case tables."""
    ascii_upper = (
        f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"
    )
    return f"IF(octet_length({text}) = length({text}), {ascii_upper}, upper({text}))"


def normalize_symbol(text: str) -> str:
    """Trim and uppercase a ticker or index name, returning null if it is blank.

    Most symbols contain only visible ASCII characters below `a` and are returned unchanged.
    """
    normalized = (
        f"IF({trim_whitespace(text)} = '', NULL, {upper_case(trim_whitespace(text))})"
    )
    return f"IF({text} RLIKE r'\\A[!-`]+\\z', {text}, {normalized})"
