"""URL expressions: the host of a plain ``http://`` URL and the scheme text.

The click logs' collectors only ever recognised lower-case ``http://`` URLs,
and took the host as the text between the second and third '/', dropping a
``:port`` suffix. That rule is kept exactly, because it defines which clicks
count; ``parse_url`` would accept more URLs and split hosts differently.
Only plain string functions are used (no regular expressions), and they
scan the URL only up to its third '/', so a 4,000-character URL costs no
more than a short one.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_PREFIX = "http://"


def http_host(url: Column) -> Column:
    """Host of an ``http://`` URL without its port; null when the URL has no usable host.

    The URL has a host only if, after ``http://`` and any further slashes,
    some character other than '/' follows. The host piece is the text between
    the second and third '/'. If that piece is ``A:B`` followed by any number
    of colons, where A and B hold no colon and B is not empty, the host is A;
    otherwise it is the whole piece. Nothing is lower-cased and '?', '#' and
    '@' are not delimiters: ``http://a.test?q=1`` gives ``a.test?q=1`` and
    ``http:///p`` gives ``''``.
    """
    # Usually the character after the prefix is already not '/'; only URLs with
    # extra slashes pay for looking further.
    next_char = F.substring(url, len(_PREFIX) + 1, 1)
    rest_has_text = F.ltrim(F.substring(url, len(_PREFIX) + 1, 1 << 30), F.lit("/")) != ""
    has_host = url.startswith(_PREFIX) & (
        F.when(next_char == "", F.lit(False)).when(next_char != "/", F.lit(True)).otherwise(rest_has_text)
    )
    # Text between the second and third '/'; scans only up to the third '/'.
    piece = F.substring_index(F.substring_index(url, "/", 3), "/", -1)
    core = F.rtrim(piece, F.lit(":"))
    first = F.instr(core, ":")
    second = F.instr(F.substring(core, first + 1, F.lit(1 << 30)), ":")
    host = F.when((first > 0) & (second == 0), F.substring(core, F.lit(1), first - 1)).otherwise(piece)
    return F.when(has_host, host)


def url_scheme(url: Column) -> Column:
    """Text before the first ``://``, case kept; ``''`` when the URL has none."""
    return F.when(F.instr(url, "://") > 0, F.substring_index(url, "://", 1)).otherwise(F.lit(""))
