"""Builders for small result pages. All content is synthetic test data."""

from datetime import datetime, timedelta

START_TIME = datetime(2024, 3, 10, 1, 55)
ERROR_PAGE = (
    '<html><body><div id="principal-interno"><div><div><h4>Error del servidor 500</h4>'
    "</div></div></div></body></html>"
)


def span(label, value):
    return f"<span><strong>{label}</strong>{value}</span>"


def table(css_class, rows):
    return (
        f'<table class="{css_class} table table-condensed table-striped">{rows}</table>'
    )


def card(key, title="TITULO", labels="", body="", heading="<h4>PROYECTO DE LEY</h4>"):
    spans = span("Iniciado en", "Diputados") + span("Expediente", key) + labels
    return (
        f'<div class="detalle-proyecto">{heading}<div class="dp-metadata">{spans}</div>'
        f'<div class="dp-texto">{title}</div>{body}</div>'
    )


def page(*cards, total=None):
    paginator = (
        ""
        if total is None
        else f'<div class="detalle-paginador">Página 1 de {total}</div>'
    )
    return (
        '<html><body><div id="principal-interno"><div><div><h4>Resultados</h4></div></div>'
        f"{''.join(cards)}{paginator}</div></body></html>\n"
    )


def fetch(fetch_id, html, keyword="agua", page_no=1, run_id=1, seconds=0, url=None):
    """Build a `result_pages` row with a fetch time of `START_TIME` plus `seconds`."""
    fetched_at = START_TIME + timedelta(seconds=seconds)
    return fetch_id, run_id, keyword, page_no, url, fetched_at, fetched_at, html
