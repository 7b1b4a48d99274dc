"""Column expressions for text cleaning, case conversion and decoding."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

HTML_ESCAPES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", '"': "&quot;"}


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def fold(text: Column | str) -> Column:
    """Strip and lowercase text to normalize names, labels and addresses for comparison."""
    return F.lower(strip(text))


def is_non_empty(text: Column | str) -> Column:
    """Return true if the text is neither null nor empty, otherwise false."""
    return F.coalesce(F.octet_length(text) > 0, F.lit(False))


def title_case(text: Column | str) -> Column:
    """Title-case the first letter of each run of letters: ``o'hara`` becomes ``O'Hara``."""

    def capitalize(word: Column) -> Column:
        return F.concat(F.initcap(F.left(word, F.lit(1))), F.substr(word, F.lit(2)))

    words = F.regexp_extract_all(text, F.lit(r"\p{L}+\P{L}*"), 0)
    prefix = F.regexp_extract(text, r"^\P{L}*", 0)
    return F.concat(prefix, F.array_join(F.transform(words, capitalize), ""))


def file_slug(name: Column | str) -> Column:
    """Build a lowercase file name, replacing each non-alphanumeric character with ``_``."""
    return F.regexp_replace(F.lower(name), r"[^\p{L}\p{N}]", "_")


def repo_slug(name: Column | str) -> Column:
    """Build a lowercase repository name by joining ASCII alphanumeric runs with ``-``."""
    return F.btrim(F.regexp_replace(F.lower(name), "[^a-z0-9]+", "-"), F.lit("-"))


def escape_html(text: Column | str) -> Column:
    """Escape text for use in an HTML element or a double-quoted attribute."""
    return _apply_replacements(text, HTML_ESCAPES)


def decode_text(content: Column) -> Column:
    """Decode UTF-8, dropping invalid bytes, and normalize CRLF and CR line endings to LF."""
    raw = content.cast("string")
    # Spark replaces invalid bytes with U+FFFD, so escape existing U+FFFD to avoid dropping it too.
    escaped = _apply_replacements(raw, {"\0": "\0n", "\ufffd": "\0r"})
    repaired = _apply_replacements(
        F.make_valid_utf8(escaped), {"\ufffd": "", "\0r": "\ufffd", "\0n": "\0"}
    )
    decoded = F.coalesce(F.try_validate_utf8(raw), repaired)
    return _apply_replacements(decoded, {"\r\n": "\n", "\r": "\n"})


def _apply_replacements(text: Column | str, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = F.replace(text, F.lit(old), F.lit(new))
    return text
