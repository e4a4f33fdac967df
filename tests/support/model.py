"""Pure-Python reference model of a data directory, built row by row without Spark."""

import json
import math
import re
from collections import defaultdict
from datetime import date
from decimal import Decimal
from functools import cached_property
from types import SimpleNamespace

import pyarrow.parquet as pq

from tests.support import dom

CHILD_CLASSES = {
    "Firmantes": "dp-firmantes",
    "Giros": "dp-giros-diputados",
    "Tramites": "dp-tramites",
}


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def unique(items):
    return list(dict.fromkeys(items))


def filled(text):
    return (text or "").strip() or None


def clean_list(items):
    return unique(filter(None, map(filled, items or [])))


def to_integer(text):
    return int(text) if re.fullmatch("[0-9]{1,9}", (text or "").strip()) else None


def to_date(text):
    text = (text or "").strip()
    if re.fullmatch("[0-9]{2}/[0-9]{2}/[0-9]{4}", text):
        text = "-".join(reversed(text.split("/")))
    try:
        return (
            date.fromisoformat(text)
            if re.fullmatch(r"(19|20)\d\d-\d\d-\d\d", text)
            else None
        )
    except ValueError:
        return None


def key_parts(key):
    match = re.fullmatch(r"([0-9]+)(?:-(\w+)-|/)([0-9]+)", key)
    return (int(match[1]), match[2], int(match[3])) if match else (None, None, None)


def year_of(key):
    return key_parts(key)[2]


def cell_text(cell):
    return " ".join(re.sub("[\n\t]", "", dom.text(cell)).split()) or None


def parse_table_grid(table):
    """Return the header and data rows, each as a dict of column index to cell text."""
    rows = [
        e
        for e in table.descendants()
        if e.tag == "tr" and e.enclosing("table") is table
    ]
    rows.sort(key=lambda row: (row.parent.tag == "tfoot") - (row.parent.tag == "thead"))
    cells = [
        [c for c in row.children if getattr(c, "tag", "") in ("td", "th")]
        for row in rows
    ]
    grid = [{} for _ in rows]
    for row_idx, row in enumerate(rows):
        for cell in cells[row_idx]:
            start_col = next(
                column for column in range(10_000) if column not in grid[row_idx]
            )
            colspan = to_integer(cell.get("colspan")) or 1
            rowspan = to_integer(cell.get("rowspan"))
            rowspan = 1 if rowspan is None else rowspan or len(rows)
            for i in range(row_idx, min(row_idx + rowspan, len(rows))):
                if rows[i].parent is row.parent:
                    grid[i].update(
                        {start_col + j: cell_text(cell) for j in range(colspan)}
                    )
    if rows and {cell.tag for cell in cells[0]} == {"th"}:
        return grid[0], grid[1:]
    return {}, grid


class Card:
    def __init__(self, fetch, position, element):
        self.fetch = fetch
        self.position = position
        self.element = element
        self.keyword = fetch.keyword
        metadata = element.first_of_class("dp-metadata")
        self.spans = metadata and [e for e in metadata.descendants() if e.tag == "span"]
        self.key_text = (
            dom.text(self.spans[1]).strip() if len(self.spans or []) > 1 else None
        )
        matches = (
            re.search(p, self.key_text or "") for p in (r"\d+-\w+-\d+$", r"\d+/\d+$")
        )
        self.key = next((match[0] for match in matches if match), None)
        self.tipo = dom.sole_text(element.first(lambda e: e.tag == "h4"))
        self.titulo = dom.sole_text(element.first_of_class("dp-texto"))
        self.label_spans = [
            (dom.sole_text(nodes[0]), dom.sole_text(nodes[1]))
            for nodes in (span.children for span in self.spans or [])
            if len(nodes) > 1
            and not isinstance(nodes[0], str)
            and dom.sole_text(nodes[0])
        ]
        self.labels = dict(self.label_spans)
        button = element.first(lambda e: e.get("class") == "btn btn-info")
        attributes = button.attributes if button else []
        self.link = next(
            (value or "" for name, value in attributes if "href" in name), None
        )
        summary = element.first(lambda e: re.match(r"sumario\w+", e.get("id") or ""))
        self.sumario = summary and filled(
            dom.sole_text(next(iter(summary.children), None))
        )
        self.headers, self.tables = {}, {}
        for name, css_class in CHILD_CLASSES.items():
            self._read_table(name, f"{css_class} table table-condensed table-striped")

    def _read_table(self, name, classes):
        table = self.element.first(
            lambda e: e.tag == "table" and e.get("class") == classes
        )
        if table:
            header, rows = parse_table_grid(table)
            columns = {
                text: idx for idx, text in sorted(header.items(), reverse=True) if text
            }
            self.headers[name] = set(columns)
            self.tables[name] = [
                {text: row.get(idx) for text, idx in columns.items()} for row in rows
            ]

    def rows(self, table, *headers):
        return [
            tuple(row.get(name) for name in headers)
            for row in self.tables.get(table, [])
        ]

    @property
    def signers(self):
        return self.rows("Firmantes", "Firmante", "Distrito", "Bloque")

    @property
    def committees(self):
        return [name for (name,) in self.rows("Giros", "Comision")]

    @property
    def steps(self):
        return self.rows("Tramites", "Camara", "Movimiento", "Fecha", "Resultado")

    def cells(self, keywords):
        scalar_fields = {"Tipo de Proyecto": self.tipo, "Título": self.titulo}
        scalar_fields |= {"Link": self.link, "Sumario": self.sumario}
        cells = {
            (0, name): value for name, value in (self.labels | scalar_fields).items()
        }
        cells |= {
            (idx, "Palabra Clave"): keyword for idx, keyword in enumerate(keywords)
        }
        for table, rows in self.tables.items():
            for idx, row in enumerate(rows):
                cells |= {
                    (idx, f"{table}.{header}"): value for header, value in row.items()
                }
        return cells


class Fetch(SimpleNamespace):
    def __init__(self, copies):
        super().__init__(**vars(copies[0]), n_copies=len(copies))
        self.keyword = self.keyword.strip()
        self.search = (self.run_id, self.keyword)
        self.page = (*self.search, self.page_no)
        self.month = self.fetched_at.date().replace(day=1)
        root = dom.parse(self.html or "")
        banner = root.first(self._is_banner)
        self.failed = (
            bool(banner) and dom.text(banner).strip() == "Error del servidor 500"
        )
        self.good = not self.failed and (self.html or "").strip().endswith("</html>")
        self.state = "good" if self.good else "failed" if self.failed else "broken"
        self.total, self.cards = None, []
        if self.good:
            paginator = root.first_of_class("detalle-paginador")
            match = paginator and re.search(
                r"Página \d+ de (\d{1,9})\b", dom.text(paginator)
            )
            self.total = int(match[1]) if match else 1
            card_nodes = [
                e for e in root.descendants() if "detalle-proyecto" in e.classes
            ]
            self.cards = [
                Card(self, position, node) for position, node in enumerate(card_nodes)
            ]

    @staticmethod
    def _is_banner(element):
        for tag in ("h4", "div", "div"):
            if element.tag != tag:
                return False
            element = element.parent
        return element.get("id") == "principal-interno"


class RecordFile(SimpleNamespace):
    def __init__(self, row):
        super().__init__(**vars(row))
        self.name = re.split(r"[/\\]", self.file_path)[-1]
        match = re.fullmatch(r"(\d+)-(\w+-)?(\d+)\.json", self.name)
        self.key = match and (self.name[:-5] if match[2] else f"{match[1]}/{match[3]}")
        self.cells = self._read_cells()

    def _read_cells(self):
        try:
            columns = json.loads(self.body or "", object_pairs_hook=tuple)
        except ValueError:
            return None
        if not isinstance(columns, tuple) or {type(rows) for _, rows in columns} != {
            tuple
        }:
            return None
        cells = {}
        for column, rows in columns:
            child_match = re.fullmatch(r"\('(.*)', '(.*)'\)", column)
            name = ".".join(child_match.groups()) if child_match else column
            for label, value in rows:
                index_match = re.fullmatch(r"\('.*', (\d+)\)", label)
                cell_key = int(index_match[1]) if index_match else 0, name
                cells[cell_key] = cells.get(cell_key) if value is None else str(value)
        return cells


class Bill(SimpleNamespace):
    def __init__(self, row):
        super().__init__(**vars(row))
        self.labels = {e["etiqueta"]: filled(e["valor"]) for e in self.meta or [] if e}
        self.filed_on = to_date(self.labels.get("Fecha"))
        self.tags = clean_list(self.keywords)


class ReferenceModel:
    """Tables in a data directory. Fetches and cards are in fetch order; files are newest first."""

    def __init__(self, data_dir):
        self.data_dir = data_dir

    def rows(self, table):
        rows = pq.read_table(f"{self.data_dir}/{table}.parquet").to_pylist()
        return [SimpleNamespace(**row) for row in rows]

    def child_rows(self, table):
        """Return a child table indexed as `{expediente: {ord: row}}`."""
        rows = defaultdict(dict)
        for row in self.rows(table):
            rows[row.expediente][row.ord] = row
        return rows

    @cached_property
    def fetches(self):
        rows_by_id = group_by(self.rows("result_pages"), lambda row: row.fetch_id)
        return sorted(
            map(Fetch, rows_by_id.values()), key=lambda f: (f.fetched_at, f.fetch_id)
        )

    @cached_property
    def searches(self):
        return dict(group_by(self.fetches, lambda fetch: fetch.search))

    @cached_property
    def pages(self):
        return dict(group_by(self.fetches, lambda fetch: fetch.page))

    @cached_property
    def cards(self):
        return [card for fetch in self.fetches for card in fetch.cards]

    def sightings(self, predicate=lambda card: True):
        """Return the cards that match the predicate, grouped by key."""
        return dict(
            group_by((c for c in self.cards if c.key and predicate(c)), lambda c: c.key)
        )

    @cached_property
    def files(self):
        by_path = sorted(
            map(RecordFile, self.rows("record_files")), key=lambda f: f.file_path
        )
        return sorted(by_path, key=lambda file: file.modified_at, reverse=True)

    @cached_property
    def files_by_key(self):
        return dict(
            group_by((file for file in self.files if file.key), lambda file: file.key)
        )

    @cached_property
    def documents(self):
        return {f.key: f for f in reversed(self.files) if f.key and f.cells is not None}

    @cached_property
    def bills(self):
        return {row.expediente: Bill(row) for row in self.rows("bills")}

    @cached_property
    def runs(self):
        return sorted(
            self.rows("harvest_runs"), key=lambda run: (run.started_at, run.run_id)
        )

    @cached_property
    def forms(self):
        """Each sheet's non-blank fields as `{sheet_id: {param: (text, parsed_date)}}`."""
        forms = defaultdict(dict)
        for row in sorted(self.rows("search_params"), key=lambda row: row.row_no):
            text = row.text_value
            if row.date_value:
                text = f"{row.date_value:%d/%m/%y}"
            elif row.number_value is not None and not math.isnan(row.number_value):
                text = f"{Decimal(repr(row.number_value + 0.0)).normalize():f}"
            if filled(text):
                forms[row.sheet_id][row.param] = text, row.date_value or to_date(text)
        return forms

    @cached_property
    def keyword_items(self):
        """Each logged run's keyword cell, split on commas without trimming whitespace."""
        cells = {
            run.run_id: self.forms[run.sheet_id].get("strPalabras", [""])
            for run in self.runs
        }
        return {run_id: cell[0].split(",") for run_id, cell in cells.items()}

    def is_planned(self, card):
        return card.keyword in clean_list(self.keyword_items.get(card.fetch.run_id))

    @cached_property
    def bills_of(self):
        """The set of bill keys for each signer."""
        groups = group_by(self.rows("bill_signers"), lambda row: row.firmante)
        return {
            name: {r.expediente for r in rows}
            for name, rows in groups.items()
            if name is not None
        }
