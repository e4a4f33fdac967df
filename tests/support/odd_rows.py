"""Synthetic edge-case rows to add to the sample tables. Many are intentionally malformed."""

from datetime import date, datetime
from itertools import pairwise

from tests.support.markup import ERROR_PAGE, card, fetch, page, span, table

_STORED_AT = datetime(2023, 12, 31)
_EDGE_CASE_TEXT = ' "a", \\n\\ b\r\nc\rd\n\te [x]^$*.-😀 '
_EDGE_CASE_KEYWORDS = ["a/b%2F*", "Agua", "línea\nrota", "ñ" * 150, "x: 3"]

_SIGNERS_HTML = table(
    "dp-firmantes",
    "<caption>x</caption><THEAD><TR><TH>Bloque<TH> Firmante <TH><TH>Bloque<TH>Cargo</THEAD>"
    "<tr><td>A&nbsp;&amp; B<td><a href='>'>PÉ\n\tREZ</a>,  Ana<td>?<td>otro<tr></tr>"
    "<tr><td rowspan=2>C<td><!-- <td> -->GIL<tr><td><table><tr><td>LU</td><td>NA</table>",
)
_REFERRALS_HTML = table("dp-giros-senado", "<tr><th>Comision<tr><td>AJENA") + table(
    "dp-giros-diputados",
    "<tr><th>Comision<tr><td><tr><td>SALUD<tr><td>salud<tr><td>SALUD",
)
_STEPS_HTML = table(
    "dp-tramites",
    "<tr><th>Fecha<th>Movimiento<tr><td>31/02/2024<td>Giro<tr><td>2024-02-29<tr><td>2024-02-29",
)
_ANNEXES_HTML = (
    "<table><td colspan='2' rowspan=\"3\">a<td>b<td rowspan=0>c<tr><tr><td>d<td>007</table>"
    '<table class=" x y"><thead><tr><th rowspan=2 colspan=2>H<th></thead><tr><td>1<td>2<td>3<td>'
    "</table><table></table>"
)
_LABELS_HTML = (
    span("Estado", "abierto")
    + span("estado", "en minúscula")
    + span("Estado", "<i>a <b>b</b></i>")
    + span("Título", "no es el título")
    + span("ord", "1")
    + span(
        'Nro. `a`, "b"\n',
        " &lt;1&gt; &#150; &#x1F600; &check; &bogus; &amp;amp; &ntilde ",
    )
    + "<span>suelto<b>x</b></span><span><b>solo</b></span><span><br>vacío</span>"
    + "<span><b><b>doble</b>y</b>z</span><span><b>Nota</b><!-- c -->texto</span>"
    + "<span><em><b>Fuera</b></em><span><b>Dentro</b>v</span></span>"
)
_CARDS = [
    card(
        "9001-D-2024",
        _EDGE_CASE_TEXT,
        _LABELS_HTML,
        _SIGNERS_HTML + _REFERRALS_HTML + _STEPS_HTML + _ANNEXES_HTML,
    ),
    card(
        "(antes 1-D-2000) 9002-&Eacute;_1-2024&nbsp;",
        "a < b",
        body=table("dp-firmantes", "<td>X"),
    ),
    card(
        "90/2024",
        "<p><b>envuelto</b></p>",
        body="<div id='sumario_1'><p> uno <p>dos</div>",
    ),
    card(
        "9003-D-2024",
        "",
        body='<input data-HREF=/a?b=1&reg=2&amp;c class="btn btn-info" href="#">',
    ),
    card(
        "9004-D-2024",
        heading="<H4 title='</h4>'>LEY<!-- x --></H4>",
        body="<a class='btn btn-info'>",
    ),
    card(
        "9005-D-2024", body="<div>" * 20 + "<script>'</div>'</script>" + "</div>" * 20
    ),
    card("9006-D-2024", body=card("9007-D-2024")),
    card("sin número"),
    '<section data-x="a>b" CLASS=detalle-proyecto><div class="dp-metadata"></div></section>',
    "<div class='a detalle-proyecto\tb'></div>",
    '<div class="detalle-proyectos" data-class="detalle-proyecto"></div>',
    f"<!-- {card('9008-D-2024')} --><a title='{card('9009-D-2024')}'></a>",
]


def _make_page_with_state(state, body=""):
    return page(
        card("8001-D-2020", " NUEVO ", span("Estado", state) + span("Ley", "7"), body)
    )


def _make_pages():
    banner = "<h4>Error del servidor 500</h4>"
    error_variant = ERROR_PAGE.replace(
        "Error del", "&nbsp;<b>&#69;rror</b> del"
    ).replace("<div><div>", "<p>aviso</p><div><h4>x</h4></div><div class='a'><br><div>")
    url = "https://legislatura.example/resultados"
    fetch_kwargs = [
        dict(
            html=page(*_CARDS, total=5),
            keyword=" agua\xa0",
            url=f"{url}?a=pagina=3#pagina=4",
        ),
        dict(
            html=ERROR_PAGE,
            page_no=2,
            seconds=1,
            url=f"{url}?xpagina=1&pagina=02&pagina=3",
        ),
        dict(html=error_variant, page_no=3, seconds=2.999999, url=f"{url}?pagina"),
        dict(
            html=page(*_CARDS[:2], total=6),
            page_no=3,
            seconds=2.999999,
            url=f"{url}?pagina=x",
        ),
        dict(html=ERROR_PAGE[:-30], page_no=4, seconds=302.999999, url=""),
        dict(html=page(total=5), page_no=2, seconds=3601),
        dict(html=page(total=5), page_no=4, seconds=3903),
        dict(html=ERROR_PAGE, seconds=3904),
        dict(html=page(total=9), seconds=3905),
        dict(
            html=page(card("9010-D-2024", heading=banner), banner),
            page_no=7,
            seconds=4000,
        ),
        dict(html=page(*_CARDS)[:-9], page_no=5, seconds=4001),
        dict(html=" ", keyword="vacía"),
        dict(html=page(total=0), keyword="cero"),
        dict(html=page(*_CARDS), keyword=" ", run_id=9002),
        dict(html=ERROR_PAGE, keyword="\t", run_id=9002, page_no=2),
        dict(html=page(_CARDS[0]), run_id=9099, seconds=-86_400 * 400),
        *(dict(html=ERROR_PAGE, keyword=keyword) for keyword in _EDGE_CASE_KEYWORDS),
        *(
            dict(html=page(_CARDS[0]), keyword=keyword, seconds=9)
            for keyword in _EDGE_CASE_KEYWORDS
        ),
        *(
            dict(
                html=_make_page_with_state(state, _STEPS_HTML),
                page_no=8,
                seconds=2000 * n,
            )
            for n, state in enumerate(["a", " a ", "b", " ", "b", "a", "a", "A", "b"])
        ),
    ]
    rows = [
        fetch(900_000 + n, **({"run_id": 9001} | kw))
        for n, kw in enumerate(fetch_kwargs)
    ]
    return rows + rows[:3]


def _make_files():
    # Malformed JSON or an unexpected schema: none of these bodies parses as a record.
    invalid_bodies = [
        '{"a":{"b":1}} x',
        '{"a":{}}}',
        '[{"a":{"b":1}}]',
        "{'a':{'b':1}}",
        '{"a":null}',
    ]
    invalid_bodies += [
        '{"a":{"b":1},"c":""}',
        '{"a":{"b":1},"c":[]}',
        '{"a":{"b":1},"c":3}',
        " ",
        None,
    ]
    duplicate_cells_body = (
        '{"Título":{"x":"antes","(\'8001-D-2020\', 0)":" BASE ","y":null},'
        '"título":{"0":"\\r\\n\\""},'
        '"(\'Giros\', \'Comision\')":{"(\'k\', 7)":12,"(\'k\', 2)":""},"Exp":{"0":"None"},'
        '"Solo nulos":{"0":null},"Tipo de Proyecto":{"0":" None"}}\n'
    )
    files = [
        (f"/x/{8100 + n}-D-2020.json", body) for n, body in enumerate(invalid_bodies)
    ]
    files += [
        ("/b/8001-D-2020.json", '{"Título":{"0":"segundo"}}'),
        ("/a\\8001-D-2020.json", duplicate_cells_body),
        ("/0/8001-D-2020.json", "{"),
        ("81-02020.json", '{"Título":{"0":"ñ\\u0000😀"}}'),
        ("/x/notas7.json", "{}"),
        ("/x/8002-D-2020.json/", "{}"),
    ]
    return [(path, _STORED_AT, body) for path, body in files]


def _make_bill(key, title=None, labels=(), keywords=None, summary=None):
    return key, _STORED_AT, None, title, labels and list(labels), "", summary, keywords


def _make_bills():
    chain = [f"{8200 + n}-S-2019" for n in range(40)]
    cycle = ["8300-S-2019", "8301-S-2019", "8302-S-2019", "8303-S-2019", "8301-S-2019"]
    labels = [
        ("Fecha", " 2020-02-29"),
        None,
        ("Estado", "a"),
        ("Ley", "1"),
        ("Ley", " "),
    ]
    labels += [(None, "x"), ("Orden del Dia", "007 / 2020/1")]
    return [
        _make_bill(
            "8001-D-2020",
            "BASE",
            labels,
            [" agua", None, "", "agua", "x"],
            _EDGE_CASE_TEXT,
        ),
        _make_bill("8100-D-2020", _EDGE_CASE_TEXT, None, [], "EL AGUA"),
        _make_bill(
            "sin clave",
            "LEY 007.1234, ley 20.345ley 9 ÁLEY 3 ley  4",
            [("Fecha", "01/01/1899")],
        ),
        _make_bill(
            "0-D-2020", " \n", [("Reproduce", "0-D-2020"), ("Tratado con", "ajena")]
        ),
        _make_bill("8002-D-2020", "AGUAS Línea\nRota", [("Tratado con", " ajena")]),
        *(
            _make_bill(a, labels=[("Reproduce", b)])
            for a, b in [*pairwise(chain), *pairwise(cycle)]
        ),
    ]


def _make_signers():
    names = ["ÑU, A.", "ÑU A", "nub", "NB", "B", "...", "", "?", "ß", "SS"]
    keys = ["8001-D-2020", "sin clave", "huérfano", "9001-D-2024"]
    rows = [
        (key, n, name, None, "" if n else "X")
        for key in keys
        for n, name in enumerate(names)
    ]
    return (
        rows
        + rows[:2]
        + [("8002-D-2020", 5, "B", "", None), ("8002-D-2020", 9, "B", " ", "Y")]
    )


def _make_sheets():
    sheets = {
        9001: [
            (
                "strPalabras",
                ",".join(["agua", "", " agua", *_EDGE_CASE_KEYWORDS]),
                None,
                None,
            )
        ],
        9002: [
            ("strOrdenDelDiaNro", " 7", float("nan"), None),
            ("strOrdenDelDiaNro", "\xa0", None, None),
        ],
        9003: [
            ("strFechaInicio", "x", 1.0, date(2020, 2, 29)),
            ("strFechaFin", "29/02/2020", None, None),
        ],
        9004: [("strPalabras", None, 1e15, None), ("Notas", None, 0.00001, None)],
        9005: [
            ("strFirmante", "...", None, None),
            ("strMostrarDictamenes", None, 0.0, None),
        ],
        9006: [("strFechaFin", None, None, date(1800, 1, 1))],
        9007: [("strFechaInicio", None, 2020.0, None)],
    }
    return [
        (sheet, n, *row) for sheet, rows in sheets.items() for n, row in enumerate(rows)
    ]


EDGE_CASE_ROWS = {
    "search_params": _make_sheets(),
    "harvest_runs": [
        (9001, 9001, _STORED_AT),
        (9002, None, _STORED_AT),
        (9003, 777, _STORED_AT),
    ],
    "result_pages": _make_pages(),
    "record_files": _make_files(),
    "bills": _make_bills(),
    "bill_signers": _make_signers(),
    "bill_referrals": [
        ("8001-D-2020", 3, ""),
        ("8001-D-2020", 3, ""),
        ("9001-D-2024", 6, "AJENA"),
    ],
    "bill_steps": [
        ("8001-D-2020", 4, None, None, "2024-02-29", "viejo"),
        ("8001-D-2020", 1, "Senado", "Dictamen", "28/02/2020", None),
        ("8001-D-2020", 2, "Senado", "Dictamen", " 29/02/2020\n", ""),
        ("sin clave", 0, None, "Aprobado", None, None),
    ],
}
