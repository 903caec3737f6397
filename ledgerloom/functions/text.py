"""String expressions for currency codes, names, handles and image URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Size identifiers in profile image URLs, for the fetched thumbnail, the logo and the banner.
THUMBNAIL_SIZE = "normal"
LOGO_SIZE = "400x400"
BANNER_SIZE = "1500x500"


def currency_code(currency: Column) -> Column:
    """Decode an even-length hex currency code as UTF-8 without NULs, falling back to the input."""
    is_hex = currency.rlike(r"\A[0-9A-Fa-f]+\z") & (F.length(currency) % 2 == 0)
    decoded = F.try_validate_utf8(F.unhex(currency).cast("string"))
    return F.coalesce(F.when(is_hex, F.replace(decoded, F.lit("\0"))), currency)


def ticker_key(currency: Column, issuer: Column) -> Column:
    """Build a currency's ticker key, ``code.issuer``; null if the issuer is null."""
    return F.concat(currency_code(currency), F.lit("."), issuer)


def last_url_segment(url: Column | str) -> Column:
    """Return the text after a URL's last slash, or the whole URL if it has no slash."""
    return F.substring_index(url, "/", -1)


def strip_white_space(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace."""
    return F.regexp_replace(text, r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z", "")


def resized_image_url(url: Column | str, size: str) -> Column:
    """Rewrite a profile thumbnail URL to the given size; an empty string if the URL is null."""
    return F.coalesce(F.replace(url, F.lit(THUMBNAIL_SIZE), F.lit(size)), F.lit(""))


def unbroken_base64(text: Column) -> Column:
    """Base64-encode the UTF-8 bytes and remove the line breaks that Spark inserts."""
    return F.replace(F.base64(text.cast("binary")), F.lit("\r\n"))
