"""Column expressions that extract status, pagination and bill cards from result page HTML.

The expressions are large and never change, so each is built once per process and cached.
"""

from functools import cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from pagemill.functions import markup, tags
from pagemill.functions.binding import let
from pagemill.functions.text import first_match, is_blank, parse_integer, strip

GOOD, FAILED, BROKEN = "good", "failed", "broken"

RESULTS_URL = "https://legislatura.example/resultados"

# Site-specific markup of a result page.
_CONTENT_ID = "principal-interno"
_ERROR_BANNER = "Error del servidor 500"
_PAGINATOR_CLASS = "detalle-paginador"
_PAGINATOR_TEXT = r"(?U)Página\s+[0-9]+\s+de\s+([0-9]+)"
_CARD_CLASS = "detalle-proyecto"
_PAGE_PARAMETER = "pagina"


@cache
def is_whole(html: str) -> Column:
    """Check that the page is not truncated."""
    # Searching back from the end is cheaper than stripping the whole page.
    tail = F.substring_index(html, "</html>", -1)
    return (F.octet_length(tail) < F.octet_length(html)) & is_blank(tail)


@cache
def may_show_banner(html: str) -> Column:
    """Cheaply prefilter for the server error banner, so nearly all good pages skip the tag walk.

    True if the text of any `h4` starts with the banner's first letter or with an entity.
    """
    padding = rf"(?:(?U:\s)|</(?!{tags.tag('h4')})[^>]*>|<(?!/){tags.TOKEN})*+"
    heading = f"[hH]4{tags.TAG_REST}{padding}[{_ERROR_BANNER[0]}&]"
    return F.col(html).rlike(rf"(?s)\A{tags.up_to_tag(heading, token='')}<")


@cache
def shows_banner(marked: str) -> Column:
    """Check whether the first `div > div > h4` under the content element is the error banner."""
    content = markup.all_inner_html(marked, tags.id_is(_CONTENT_ID), nested=False)
    heading = F.get(markup.inner_html_at_path(content, ("div", "div", "h4")), 0)
    return strip(markup.extract_text(heading)) == _ERROR_BANNER


@cache
def paginator(html: str) -> Column:
    """Return a single-element array holding the first paginator's inner HTML or null."""
    return F.array(markup.first_inner_html(html, tags.has_class(_PAGINATOR_CLASS)))


@cache
def stated_total(paginator: str) -> Column:
    """Parse the total page count from `paginator`, defaulting to 1 if missing or unparseable."""
    page_count = first_match(
        markup.extract_text(F.get(paginator, 0)), _PAGINATOR_TEXT, 1
    )
    return F.coalesce(parse_integer(page_count), F.lit(1))


@cache
def cards(html: str) -> Column:
    """Return the inner HTML of every bill card on the page, in document order."""
    selector = tags.has_class(_CARD_CLASS)

    def include_nested(outer_cards: Column) -> Column:
        may_have_nested = F.exists(outer_cards, lambda card: card.contains(_CARD_CLASS))
        return F.when(may_have_nested, markup.all_inner_html(html, selector)).otherwise(
            outer_cards
        )

    return let(markup.all_inner_html(html, selector, nested=False), include_nested)


def page_url(page_no: Column | str, base_url: str = RESULTS_URL) -> Column:
    """Build the URL of a result page from its page number."""
    return F.concat(F.lit(f"{base_url}?{_PAGE_PARAMETER}="), page_no)


def page_of_url(url: Column) -> Column:
    """Parse the page number from a URL: 1 if the parameter is absent, null if not an integer."""
    pattern = rf"\A[^?#]*\?(?:[^#]*?&)??{_PAGE_PARAMETER}(?:=|(?![^&#]))([^&#]*)"
    default_page = F.when(~url.rlike(pattern), 1)
    return F.coalesce(
        default_page, parse_integer(F.try_url_decode(first_match(url, pattern, 1)))
    )
