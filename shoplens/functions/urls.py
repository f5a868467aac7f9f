"""URL parts as native Column expressions.

Products are identified by position, not by parameter name: the shop's
links carry the product in the first query parameter and its type in the
second, whatever those parameters are called. Values are taken as stored:
no percent-decoding and no case folding.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Anchored patterns over the raw URL. The query starts after the first '?'
# that comes before any '#'; a parameter's value runs from its first '=' to
# the next '&' or '#'. A parameter without '=' has no value.
FIRST_PARAM_VALUE = r"^[^?#]*\?[^&#=]*=([^&#]*)"
SECOND_PARAM_VALUE = r"^[^?#]*\?[^&#]*&[^&#=]*=([^&#]*)"
# The host sits between the first '//' and the next '/', '?' or '#'.
HOST = r"^[^/]*//([^/?#]*)"

# Delimiters of the flat export's tokenizer, replaced by a space in this order.
TOKEN_DELIMITERS = ["=", "&", "//", "/?", "www.", ".com"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _first_match(url: Column, pattern: str) -> Column:
    # regexp_extract_all yields [] when the anchored pattern does not match,
    # so get(..., 0) gives null for "absent" and '' only for an empty value.
    return F.get(F.regexp_extract_all(url, F.lit(pattern), 1), 0)


def url_product(url) -> Column:
    """Value of the URL's first query parameter, or null."""
    return _first_match(_col(url), FIRST_PARAM_VALUE)


def url_product_type(url) -> Column:
    """Value of the URL's second query parameter, or null."""
    return _first_match(_col(url), SECOND_PARAM_VALUE)


def url_domain(url) -> Column:
    """Host without one leading 'www.' and one trailing '.com'."""
    host = _first_match(_col(url), HOST)
    return F.regexp_replace(F.regexp_replace(host, r"^www\.", ""), r"\.com\z", "")


def url_tokens(url, delimiters=TOKEN_DELIMITERS) -> Column:
    """Split a URL into the flat export's tokens.

    Each literal delimiter is replaced by one space, in order, each pass
    working on the previous result; the text is then split on single
    spaces. Empty tokens between spaces stay, trailing empty tokens go.
    """
    text = _col(url)
    for d in delimiters:
        text = F.replace(text, F.lit(d), F.lit(" "))
    kept = F.rtrim(text)
    # Dropping trailing empty tokens leaves nothing when every token is empty.
    return F.when(kept == "", F.array().cast("array<string>")).otherwise(F.split(kept, " ", -1))
