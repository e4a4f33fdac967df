"""Brute-force reference implementations of the queries. Each `@expected` function yields the expected rows."""

import hashlib
import json
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, groupby, pairwise, product
from urllib.parse import parse_qs, urlsplit

from tests.support.model import (
    clean_list,
    filled,
    group_by,
    key_parts,
    parse_table_grid,
    to_date,
    to_integer,
    unique,
    year_of,
)

EXPECTED = {}

KEYWORD_COLUMN = "Palabra Clave"
CHILD_HEADERS = {
    "Firmantes": ("Firmante", "Distrito", "Bloque"),
    "Giros": ("Comision",),
    "Tramites": ("Camara", "Movimiento", "Fecha", "Resultado"),
}
CHILD_TABLE_NAMES = dict(
    zip(CHILD_HEADERS, ("bill_signers", "bill_referrals", "bill_steps"), strict=True)
)


def expected(function):
    EXPECTED[function.__name__] = function
    return function


def get_distinct_keywords(cards):
    return unique(card.keyword for card in cards)


def get_occurrences_without_files(data):
    return data.sightings(
        lambda card: card.keyword == "" and card.key not in data.files_by_key
    )


def get_reported_total(fetches):
    return next(
        (fetch.total for fetch in fetches if fetch.good and fetch.page_no == 1), 1
    )


def group_consecutive_numbers(numbers):
    for _, group in groupby(enumerate(sorted(numbers)), lambda pair: pair[1] - pair[0]):
        yield [number for _, number in group]


def find_connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = defaultdict(set, {node: {node} for node in nodes})
    for a, b in edges:
        merged = components[a] | components[b] | {a, b}
        components.update(dict.fromkeys(merged, merged))
    return components


def compute_core_numbers(adjacency):
    remaining = {node: set(neighbours) for node, neighbours in adjacency.items()}
    cores, level = {}, 0
    while remaining:
        node = min(remaining, key=lambda candidate: len(remaining[candidate]))
        cores[node] = level = max(level, len(remaining[node]))
        for neighbour in remaining.pop(node):
            remaining[neighbour].remove(node)
    return cores


@expected
def keyword_harvest(data):
    for key, cards in data.sightings(data.is_planned).items():
        for cell_key, value in cards[0].cells(get_distinct_keywords(cards)).items():
            if filled(value):
                yield key, *cell_key, value


@expected
def keyword_harvest_with_store(data):
    fields = {
        "bill_signers": "firmante",
        "bill_referrals": "comision",
        "bill_steps": "movimiento",
    }
    stored = {field: data.child_rows(table) for table, field in fields.items()}
    for key, cards in data.sightings(data.is_planned).items():
        if key in data.bills:
            record, source, tags = data.bills[key], "stored", data.bills[key].tags
            children = [
                {n: getattr(r, f) for n, r in rows[key].items()}
                for f, rows in stored.items()
            ]
        else:
            record, source, tags = cards[0], "parsed", []
            names, actions = [s[0] for s in record.signers], [
                s[1] for s in record.steps
            ]
            children = [
                dict(enumerate(items)) for items in (names, record.committees, actions)
            ]
        keywords = dict(enumerate(unique(tags + get_distinct_keywords(cards))))
        for n in set(keywords).union(*children):
            scalars = (record.tipo, record.titulo) if n == 0 else (None, None)
            yield key, n, keywords.get(n), source, *scalars, *(
                items.get(n) for items in children
            )


@expected
def full_harvest(data):
    for key, (card, *_) in get_occurrences_without_files(data).items():
        sizes = map(len, (card.labels, card.signers, card.committees, card.steps))
        yield key, year_of(key), [
            " "
        ], card.tipo, card.titulo, card.link, card.sumario, *sizes


@expected
def full_harvest_stream(data):
    """Yield the first card per key in fetch order, since all pages arrive in one micro-batch here."""
    for key, (card, *_) in get_occurrences_without_files(data).items():
        origin = card.fetch.fetch_id, card.position
        yield key, year_of(key), *origin, card.tipo, card.titulo, len(card.signers)


@expected
def yearly_archive(data):
    for name, (latest_file, *_) in group_by(data.files, lambda file: file.name).items():
        if year_match := re.search(r"([0-9]+)\.json\Z", name):
            body = (latest_file.body or "").encode()
            yield year_match[1], name, len(body), hashlib.sha256(body).hexdigest()


@expected
def archive_update(data):
    existing = Counter(map(year_of, data.files_by_key))
    added = Counter(map(year_of, get_occurrences_without_files(data)))
    for year in (existing + added).keys() - {None}:
        yield year, existing[year], added[year], existing[year] + added[year], added[
            year
        ] > 0


@expected
def failure_log(data):
    for (run, keyword), fetches in data.searches.items():
        pages = sorted({fetch.page_no for fetch in fetches if fetch.failed})
        yield run, keyword, pages, [f"{keyword}: {page}" for page in pages]


@expected
def page_ingest(data):
    current = {fetch.page: fetch for fetch in data.fetches if fetch.good}
    for f in data.fetches:
        query = parse_qs(urlsplit(f.url or "").query, keep_blank_values=True)
        url_page = None if f.url is None else to_integer(query.get("pagina", ["1"])[0])
        flags = f.run_id in data.keyword_items, current.get(f.page) is f
        yield f.fetch_id, *f.page, f.n_copies, f.state, f.total, url_page, *flags


@expected
def record_files_import(data):
    for key, file in data.documents.items():
        for cell_key, value in file.cells.items():
            if value not in (None, "None"):
                yield key, *cell_key, value, file.file_path


@expected
def record_files_export(data):
    cells = [
        (key, *cell_key, v)
        for key, f in data.documents.items()
        for cell_key, v in f.cells.items()
    ]
    n_rows = len({(key, n) for key, n, _, _ in cells})
    for column, column_cells in group_by(cells, lambda cell: cell[2]).items():
        keys = [key for key, _, _, value in column_cells if value is not None]
        yield column, len(set(keys)), len(keys), n_rows - len(keys)


@expected
def record_files_adoption(data):
    fixed_columns = ["Tipo de Proyecto", "Título", "Link", "Sumario"]
    child_prefixes = ("Firmantes.", "Giros.", "Tramites.")
    for key in data.files_by_key:
        raw_cells = data.documents[key].cells if key in data.documents else {}
        cells = {
            cell_key: v
            for cell_key, v in sorted(raw_cells.items())
            if v not in (None, "None")
        }
        keywords = [
            value for (_, name), value in cells.items() if name == "Palabra Clave"
        ]
        labels = {
            name for n, name in cells if n == 0 and not name.startswith(child_prefixes)
        }
        n_labels = len(labels - {"Palabra Clave", *fixed_columns})
        sizes = (
            len({n for n, name in cells if name.startswith(prefix)})
            for prefix in child_prefixes
        )
        yield key, year_of(key), keywords, *(
            cells.get((0, c)) for c in fixed_columns
        ), n_labels, *sizes


@expected
def record_files_from_cards(data):
    for key, cards in data.sightings(
        lambda card: card.key not in data.files_by_key
    ).items():
        for cell_key, value in (
            cards[0].cells(clean_list(get_distinct_keywords(cards))).items()
        ):
            if value is not None:
                yield key, *cell_key, value


@expected
def page_cards(data):
    for card in data.cards:
        fetch = card.fetch
        yield fetch.fetch_id, card.position, *fetch.page, card.key, card.element.inner_html


@expected
def card_rejects(data):
    for card in data.cards:
        defects = {
            "no_metadata": card.spans is None,
            "no_key_span": card.spans is not None and len(card.spans) < 2,
            "bad_key": card.key_text is not None and card.key is None,
            "no_type": not filled(card.tipo),
            "no_title": not filled(card.titulo),
        }
        for defect in filter(defects.get, defects):
            yield card.fetch.fetch_id, card.position, defect, card.key_text, card.key


@expected
def tagged_records(data):
    hits = [card for card in data.cards if card.key and card.keyword]
    for run, run_cards in group_by(hits, lambda card: card.fetch.run_id).items():
        for index, (key, cards) in enumerate(
            group_by(run_cards, lambda card: card.key).items()
        ):
            origin = cards[0].fetch.fetch_id, cards[0].position
            yield run, key, index, get_distinct_keywords(cards), len(cards), *origin


@expected
def parsed_records(data):
    for key, (c, *_) in data.sightings().items():
        scalars = c.tipo, c.titulo, to_date(c.labels.get("Fecha")), c.link, c.sumario
        arrays = sorted(c.labels.items()), c.signers, c.committees, c.steps
        yield key, *key_parts(key), *scalars, *arrays


@expected
def card_metadata(data):
    for key, (*_, card) in data.sightings().items():
        span_counts = Counter(name for name, _ in card.label_spans)
        for name, value in card.labels.items():
            yield key, name, value, str(value), span_counts[name]


@expected
def card_signers(data):
    for key, (*_, card) in data.sightings(
        lambda card: "Firmantes" in card.tables
    ).items():
        for n, signer in enumerate(card.signers):
            yield key, n, *signer, card.fetch.fetch_id


@expected
def card_referrals(data):
    for key, cards in data.sightings().items():
        for name in {name for card in cards for name in card.committees} - {None}:
            matching_cards = [card for card in cards if name in card.committees]
            seen_range = (
                matching_cards[0].fetch.fetched_at,
                matching_cards[-1].fetch.fetched_at,
            )
            yield key, name, matching_cards[-1].committees.index(
                name
            ), *seen_range, len(matching_cards)


@expected
def card_steps(data):
    for key, cards in data.sightings().items():
        card = max(reversed(cards), key=lambda candidate: len(candidate.steps))
        for n, (chamber, action, raw_date, result) in enumerate(card.steps):
            yield key, n, chamber, action, raw_date, to_date(
                raw_date
            ), result, card.fetch.fetch_id


@expected
def html_table_cells(data):
    for key, (card, *_) in data.sightings().items():
        elements = card.element.descendants()
        tables = [e for e in elements if e.tag == "table" and not e.enclosing("table")]
        for table_index, table in enumerate(tables):
            header, rows = parse_table_grid(table)
            css_class = next(iter(table.classes), None)
            for n, row in enumerate(rows):
                for column, value in row.items():
                    yield key, table_index, n, column, css_class, header.get(
                        column
                    ), value


@expected
def search_plan(data):
    for run, items in data.keyword_items.items():
        keywords = [item.strip() for item in items]
        for seq, keyword in enumerate(keywords):
            pages = {fetch.page_no for fetch in data.searches.get((run, keyword), [])}
            yield run, seq, keyword, keyword in keywords[:seq], len(pages)


@expected
def refetch_plan(data):
    planned = {
        (run, k)
        for run, items in data.keyword_items.items()
        for k in clean_list(items) or [""]
    }
    for search in planned | data.searches.keys():
        total = get_reported_total(data.searches.get(search, []))
        for page in range(1, total + 1):
            attempts = data.pages.get((*search, page), [])
            if not any(fetch.good for fetch in attempts):
                url = f"https://legislatura.example/resultados?pagina={page}"
                yield *search, page, total, len(attempts), (
                    attempts[-1].state if attempts else "missing"
                ), url


@expected
def keyword_upsert(data):
    hits = data.sightings(lambda card: card.keyword)
    for key in data.bills.keys() | hits.keys():
        bill = data.bills.get(key)
        stored = bill.tags if bill else []
        added = [k for k in get_distinct_keywords(hits.get(key, [])) if k not in stored]
        action = "inserted" if not bill else "updated" if added else "kept"
        yield key, stored + added, len(added), action, (bill or hits[key][0]).titulo


@expected
def stream_keyword_upsert(data):
    for key, keywords, n_added, action, _ in keyword_upsert(data):
        yield key, sorted(keywords), n_added, action == "inserted"


@expected
def store_refresh(data):
    def get_fields(record):
        values = (
            record.tipo,
            record.titulo,
            record.labels.get("Estado"),
            record.labels.get("Ley"),
        )
        return dict(zip(("tipo", "titulo", "estado", "ley"), map(filled, values)))

    latest_cards = {key: cards[-1] for key, cards in data.sightings().items()}
    for key in latest_cards.keys() - data.bills.keys():
        yield key, *get_fields(latest_cards[key]).values(), "inserted", []
    for key, bill in data.bills.items():
        stored, card = get_fields(bill), latest_cards.get(key)
        incoming = (
            get_fields(card) if card and card.fetch.fetched_at > bill.stored_at else {}
        )
        changes = {
            name: value
            for name, value in incoming.items()
            if value not in (None, stored[name])
        }
        yield key, *(stored | changes).values(), (
            "updated" if changes else "kept"
        ), sorted(changes)


@expected
def new_steps_merge(data):
    stored = data.child_rows("bill_steps")
    for key, rows in stored.items():
        for n, row in rows.items():
            yield key, n, row.camara, row.movimiento, row.fecha, row.resultado, False
    for key, cards in data.sightings().items():
        seen_steps = {
            (row.camara, row.movimiento, row.fecha) for row in stored[key].values()
        }
        n = max(stored[key], default=-1)
        for step in (step for card in cards for step in card.steps):
            if step[:3] not in seen_steps:
                seen_steps.add(step[:3])
                n += 1
                yield key, n, *step, True


def get_file_keywords(cells):
    return clean_list(
        cells[cell_key] for cell_key in sorted(cells) if cell_key[1] == KEYWORD_COLUMN
    )


def get_file_child_rows(cells, title):
    """Return a document's child rows keyed by `ord`, as tuples in `CHILD_HEADERS` column order."""
    ordinals = {
        n
        for n, name in cells
        if name.startswith(f"{title}.") and cells[n, name] is not None
    }
    return {
        n: tuple(cells.get((n, f"{title}.{name}")) for name in CHILD_HEADERS[title])
        for n in ordinals
    }


def get_stored_child_rows(data, title):
    """Return a stored child table as `{expediente: {ord: fields}}`."""
    grouped_rows = data.child_rows(CHILD_TABLE_NAMES[title]).items()
    fields = {
        key: {n: tuple(vars(rows[n]).values())[2:] for n in rows}
        for key, rows in grouped_rows
    }
    return defaultdict(dict, fields)


def content(cells):
    return {
        key: filled(text)
        for key, text in cells.items()
        if filled(text) and key[1] != KEYWORD_COLUMN
    }


@expected
def document_store_reharvest(data):
    hits = data.sightings(data.is_planned)
    for key in data.documents.keys() | hits.keys():
        matched_keywords = get_distinct_keywords(hits.get(key, []))
        cells = (
            data.documents[key].cells
            if key in data.documents
            else hits[key][0].cells([])
        )
        keywords = unique(get_file_keywords(cells) + matched_keywords)
        if key in data.documents:
            action = "kept" if keywords == get_file_keywords(cells) else "updated"
        else:
            action = "rebuilt" if key in data.files_by_key else "inserted"
        yield key, keywords, cells.get((0, "Título")), len(content(cells)), action


@expected
def store_consolidation(data):
    stored = {title: get_stored_child_rows(data, title) for title in CHILD_HEADERS}
    for key in data.bills.keys() | data.documents.keys():
        raw_cells = data.documents[key].cells if key in data.documents else {}
        cells = {
            cell_key: value for cell_key, value in raw_cells.items() if value != "None"
        }
        if bill := data.bills.get(key):
            scalars = (
                bill.stored_at,
                bill.tipo,
                bill.titulo,
                bill.link_url,
                bill.sumario,
            )
            bill_fields = ("stored", *scalars, bill.filed_on)
            tags = bill.tags
        else:
            columns = "Tipo de Proyecto", "Título", "Link", "Sumario", "Fecha"
            *scalars, raw_date = (cells.get((0, name)) for name in columns)
            bill_fields = (
                "file",
                data.documents[key].modified_at,
                *scalars,
                to_date(raw_date),
            )
            tags = []
            for title, rows in stored.items():
                rows[key] |= get_file_child_rows(cells, title)
        children = (
            [fields[title == "Tramites"] for _, fields in sorted(rows[key].items())]
            for title, rows in stored.items()
        )
        yield key, *bill_fields, unique(tags + get_file_keywords(cells)), *children


@expected
def store_repair(data):
    cards_by_key = data.sightings()
    for title, table in CHILD_TABLE_NAMES.items():
        null_row = (None,) * len(CHILD_HEADERS[title])
        for key, rows in get_stored_child_rows(data, title).items():
            for n, fields in rows.items():
                yield table, key, n, fields, "kept" if key in data.bills else "orphan"
            latest_first = reversed(cards_by_key.get(key, []))
            sources = [
                dict(enumerate(card.rows(title, *CHILD_HEADERS[title])))
                for card in latest_first
            ]
            sources += [
                get_file_child_rows(f.cells, title)
                for f in data.files_by_key.get(key, [])
                if f.cells
            ]
            consistent_sources = [
                s for s in sources if all(s.get(n, null_row) == rows[n] for n in rows)
            ]
            for gap in {
                n for s in consistent_sources for n in s if n < max(rows)
            } - rows.keys():
                candidates = [
                    s[gap]
                    for s in consistent_sources
                    if s.get(gap, null_row) != null_row
                ]
                if candidates and key in data.bills:
                    yield table, key, gap, candidates[0], "restored"


@expected
def rerun_digest(data):
    records, is_complete = defaultdict(dict), {}
    for card in (card for card in data.cards if card.key):
        records[card.fetch.run_id].setdefault(card.key, content(card.cells([])))
    for (run, _), fetches in data.searches.items():
        fetched_pages = {fetch.page_no for fetch in fetches if fetch.good}
        is_complete[run] = is_complete.get(run, True) and all(
            n + 1 in fetched_pages for n in range(get_reported_total(fetches))
        )
    for sheet, runs in group_by(data.runs, lambda run: run.sheet_id).items():
        for prev_run, run in pairwise([None, *(run.run_id for run in runs)]):
            previous, current = records[prev_run], records[run]
            for key in current.keys() - previous.keys():
                is_uncertain = prev_run is not None and not is_complete.get(prev_run)
                yield run, key, sheet, prev_run, "new", [], is_uncertain
            for key in previous.keys() - current.keys():
                yield run, key, sheet, prev_run, "gone", [], not is_complete.get(run)
            for key in previous.keys() & current.keys():
                if changed_columns := {
                    name
                    for (_, name), _ in previous[key].items() ^ current[key].items()
                }:
                    yield run, key, sheet, prev_run, "altered", sorted(
                        changed_columns
                    ), False


@expected
def current_results_publish(data):
    first_cards = {}
    keywords = defaultdict(list)
    results = {}
    for run in (run for run in data.runs if run.sheet_id is not None):
        run_keywords = clean_list(data.keyword_items[run.run_id])
        fetches = [
            f
            for f in data.fetches
            if f.run_id == run.run_id and f.keyword in run_keywords
        ]
        hits = group_by(
            (card for f in fetches for card in f.cards if card.key),
            lambda card: card.key,
        )
        records = []
        for key, cards in hits.items():
            stored = first_cards.setdefault(key, cards[0])
            keywords[key] = unique(keywords[key] + get_distinct_keywords(cards))
            title = filled(stored.titulo) and stored.titulo
            records.append((key, title, keywords[key], len(content(stored.cells([])))))
        failed_pages = sorted(
            {(run_keywords.index(f.keyword), f.page_no) for f in fetches if f.failed}
        )
        results[run.sheet_id] = (
            run.run_id,
            [f"{run_keywords[i]}: {n}" for i, n in failed_pages],
            records,
        )
    return ((sheet_id, *result) for sheet_id, result in results.items())


@expected
def record_folder_publish(data):
    for file in data.documents.values():
        columns = json.loads(file.body, object_pairs_hook=tuple)
        cells = {(c, row): v for c, rows in columns for row, v in rows if v is not None}
        yield from (
            (file.name, *cell_key, str(value), "file")
            for cell_key, value in cells.items()
        )
    children = {title: get_stored_child_rows(data, title) for title in CHILD_HEADERS}
    for key, bill in data.bills.items():
        if key in data.documents or not re.fullmatch(r"\d+(-\w+-|/)\d+", key):
            continue
        scalars = {"Tipo de Proyecto": bill.tipo, "Título": bill.titulo}
        scalars |= {"Link": bill.link_url, "Sumario": bill.sumario}
        cells = {
            (name, 0): v
            for name, v in (bill.labels | scalars).items()
            if name is not None
        }
        cells |= {
            (KEYWORD_COLUMN, n): keyword for n, keyword in enumerate(bill.tags or [" "])
        }
        for title, headers in CHILD_HEADERS.items():
            for n, row in children[title][key].items():
                cells |= {
                    (str((title, header)), n): v for header, v in zip(headers, row)
                }
        for (column, n), value in cells.items():
            if value is not None:
                yield f"{key.replace('/', '-')}.json", column, f"('{key}', {n})", value, "store"


def find_mismatched_fields(form, keyword, bill, signers, referrals, steps):
    """Yield the search form fields whose criteria a stored bill does not satisfy."""
    number, origin, year = key_parts(bill.expediente)
    agenda = [
        *map(to_integer, (bill.labels.get("Orden del Dia") or "").split("/")),
        None,
    ]
    text_fields = {"strTipo": bill.tipo, "strLey": bill.labels.get("Ley")}
    text_fields["strCamIni"] = bill.labels.get("Iniciado en")
    numeric_fields = {"strNumExp": number, "strNumExpAnio": year}
    numeric_fields |= {"strOrdenDelDiaNro": agenda[0], "strOrdenDelDiaAnio": agenda[1]}
    for field, (text, date) in sorted(item for item in form.items() if item[0]):
        text = text.strip()
        matches = {name: value == text for name, value in text_fields.items()}
        matches |= {
            name: n is not None and n == to_integer(text)
            for name, n in numeric_fields.items()
        }
        for step in product(("Diputados", "Senado"), ("Dictamen", "Aprobado")):
            matches[f"str{step[1]}{step[0]}"] = any(row[:2] == step for row in steps)
        matches |= {
            "strPalabras": keyword.lower() in (bill.titulo or "").lower(),
            "strNumExpOrig": origin == text.upper(),
            "strFechaInicio": date and bill.filed_on and date <= bill.filed_on,
            "strFechaFin": date and bill.filed_on and date >= bill.filed_on,
            "strFirmante": any(text in (row[0] or "") for row in signers),
            "strComision": any(text in (row[0] or "") for row in referrals),
        }
        if not matches.get(field, True):
            yield field


@expected
def site_search_audit(data):
    sheet_by_run = {run.run_id: run.sheet_id for run in data.runs}
    children = [get_stored_child_rows(data, title) for title in CHILD_HEADERS]
    successful = (f for f in data.fetches if f.good)
    planned = (
        f
        for f in successful
        if f.keyword in clean_list(data.keyword_items.get(f.run_id))
    )
    for (sheet, keyword), fetches in group_by(
        planned, lambda f: (sheet_by_run[f.run_id], f.keyword)
    ).items():
        site_keys = {card.key for fetch in fetches for card in fetch.cards if card.key}
        is_complete = any(
            len({f.page_no for f in run if 1 <= f.page_no <= get_reported_total(run)})
            == get_reported_total(run)
            for run in group_by(fetches, lambda fetch: fetch.run_id).values()
        )
        for key in site_keys - data.bills.keys():
            yield sheet, keyword, key, "unstored", [], False
        for key, bill in data.bills.items():
            if key in site_keys or keyword.lower() in (bill.titulo or "").lower():
                rows = (table[key].values() for table in children)
                mismatches = list(
                    find_mismatched_fields(data.forms[sheet], keyword, bill, *rows)
                )
                if key in site_keys:
                    yield sheet, keyword, key, (
                        "site_only" if mismatches else "both"
                    ), mismatches, False
                elif not mismatches:
                    yield sheet, keyword, key, "local_only", [], not is_complete


def get_shared_store_bills(data):
    """Yield the bills stored after the full and keyword harvests, omitting their matching sheets."""
    stored = {title: get_stored_child_rows(data, title) for title in CHILD_HEADERS}
    full_hits = data.sightings(lambda card: not card.keyword)
    keyword_hits = data.sightings(data.is_planned)
    for key in data.bills.keys() | full_hits.keys() | keyword_hits.keys():
        source = (
            "stored" if key in data.bills else "full" if key in full_hits else "keyword"
        )
        record = data.bills.get(key) or (full_hits.get(key) or keyword_hits[key])[0]
        tags, tables = (record.tags, {}) if source == "stored" else ([], record.tables)
        sizes = (
            len({*stored[t][key], *range(len(tables.get(t, [])))})
            for t in CHILD_HEADERS
        )
        yield key, source, record.titulo, unique(
            tags + get_distinct_keywords(keyword_hits.get(key, []))
        ), *sizes


@expected
def bill_state_history(data):
    def get_state(card):
        return filled(card.labels.get("Estado"))

    for key, cards in data.sightings(get_state).items():
        periods = [list(period) for _, period in groupby(cards, get_state)]
        starts = [period[0].fetch.fetched_at for period in periods] + [None]
        for n, period in enumerate(periods):
            yield key, n + 1, get_state(period[0]), starts[n], starts[n + 1], len(
                period
            )


@expected
def store_reconcile(data):
    def normalise(*texts):
        return [filled(text) or "None" for text in texts]

    for key in data.bills.keys() | data.files_by_key.keys():
        bill, files = data.bills.get(key), data.files_by_key.get(key, [])
        readable = [file.cells for file in files if file.cells is not None]
        if not (files and bill and readable):
            status = (
                "table_only" if not files else "file_only" if not bill else "unreadable"
            )
        else:
            file_values = (
                readable[0].get((0, name)) for name in ("Tipo de Proyecto", "Título")
            )
            is_match = normalise(*file_values) == normalise(bill.tipo, bill.titulo)
            status = "same" if is_match else "differs"
        yield key, len(files), len(readable), status


@expected
def key_number_gaps(data):
    keys = map(
        key_parts,
        data.bills.keys() | data.files_by_key.keys() | data.sightings().keys(),
    )
    for series, series_keys in group_by(
        (k for k in keys if k[0] is not None), lambda k: k[1:]
    ).items():
        numbers = {number for number, _, _ in series_keys}
        for gap in group_consecutive_numbers(set(range(1, max(numbers))) - numbers):
            yield *series, gap[0], gap[-1], len(gap)


@expected
def search_report(data):
    for search, fetches in data.searches.items():
        total, state_counts = get_reported_total(fetches), Counter(
            fetch.state for fetch in fetches
        )
        n_read = len({f.page_no for f in fetches if f.good and 1 <= f.page_no <= total})
        keys = [card.key for fetch in fetches for card in fetch.cards]
        counts = (
            state_counts["good"],
            state_counts["failed"],
            state_counts["broken"],
            n_read,
        )
        yield *search, total, *counts, len(keys), len(
            set(keys) - {None}
        ), n_read == total


@expected
def failure_streaks(data):
    for search, fetches in data.searches.items():
        attempts = group_by(fetches, lambda fetch: fetch.page_no)
        for streak in group_consecutive_numbers(
            page for page in attempts if attempts[page][0].failed
        ):
            times = [attempts[page][0].fetched_at for page in streak]
            n_recovered = sum(
                any(fetch.good for fetch in attempts[page]) for page in streak
            )
            yield *search, streak[0], streak[-1], len(streak), min(times), max(
                times
            ), n_recovered


@expected
def failure_by_pace(data):
    outcomes = defaultdict(list)
    for fetches in group_by(data.fetches, lambda fetch: fetch.run_id).values():
        for prev_fetch, fetch in pairwise(fetches):
            delay = (fetch.fetched_at - prev_fetch.fetched_at).total_seconds()
            bucket_start = max(
                start for start in (0, 1, 2, 5, 10, 60) if start <= delay
            )
            outcomes[bucket_start, prev_fetch.failed].append(fetch.failed)
    for group_key, failure_flags in outcomes.items():
        yield *group_key, len(failure_flags), sum(failure_flags), sum(
            failure_flags
        ) / len(failure_flags)


@expected
def pagination_drift(data):
    for key, cards in data.sightings().items():
        for search, fetches in group_by(
            (card.fetch for card in cards), lambda f: f.search
        ).items():
            pages = sorted({f.page_no for f in fetches})
            totals = [f.total for f in fetches]
            if len(pages) > 1:
                yield *search, key, pages, min(totals), max(totals)


@expected
def layout_drift(data):
    n_cards = Counter(card.fetch.month for card in data.cards)
    field_counts = defaultdict(Counter)
    for card in data.cards:
        for kind, names in (card.headers | {"label": card.labels}).items():
            for name in names:
                field_counts[kind, name][card.fetch.month] += 1
    for field, counts in field_counts.items():
        for prev_month, month in pairwise([None, *sorted(n_cards)]):
            changed = prev_month and bool(counts[month]) != bool(counts[prev_month])
            change = ("appeared" if counts[month] else "vanished") if changed else None
            yield month, *field, counts[month], counts[month] / n_cards[month], change


@expected
def keyword_overlap(data):
    hits = group_by(
        (card for card in data.cards if card.key and card.keyword), lambda c: c.keyword
    )
    results = {keyword: {card.key for card in cards} for keyword, cards in hits.items()}
    for (a, keys_a), (b, keys_b) in combinations(sorted(results.items()), 2):
        if n_shared := len(keys_a & keys_b):
            yield a, b, len(keys_a), len(keys_b), n_shared, n_shared / len(
                keys_a | keys_b
            )


@expected
def run_yield(data):
    occurrences = data.sightings(lambda card: card.fetch.run_id in data.keyword_items)
    new_counts = Counter(
        c[0].fetch.run_id for key, c in occurrences.items() if key not in data.bills
    )
    fetches = group_by(data.fetches, lambda fetch: fetch.run_id)
    n_known = len(data.bills)
    for run in (run.run_id for run in data.runs):
        keys = {card.key for fetch in fetches[run] for card in fetch.cards} - {None}
        n_known += new_counts[run]
        yield run, len(fetches[run]), len(keys), new_counts[run], n_known


@expected
def stream_failure_log(data):
    for page, fetches in data.pages.items():
        if failures := [fetch for fetch in fetches if fetch.failed]:
            recovered = any(fetch.good for fetch in fetches)
            yield *page, len(failures), failures[
                0
            ].fetched_at, recovered, f"{page[1]}: {page[2]}"


@expected
def stream_failure_windows(data):
    windows = defaultdict(Counter)
    for fetch in data.fetches:
        event_time = fetch.fetched_at
        latest_start = event_time.replace(
            minute=event_time.minute // 15 * 15, second=0, microsecond=0
        )
        for offset in range(4):
            windows[latest_start - timedelta(minutes=15 * offset)][fetch.state] += 1
    for start, state_counts in windows.items():
        n = state_counts.total()
        yield start, n, state_counts["failed"], state_counts["broken"], state_counts[
            "failed"
        ] / n


@expected
def stream_search_progress(data):
    for search, fetches in data.searches.items():
        pages = range(1, get_reported_total(fetches) + 1)
        fetch_times = {
            f.page_no: f.fetched_at
            for f in reversed(fetches)
            if f.good and f.page_no in pages
        }
        first_missing = next((page for page in pages if page not in fetch_times), None)
        completed_at = (
            None if first_missing else max(fetch_times.values(), default=None)
        )
        yield *search, len(pages), len(fetch_times), first_missing, completed_at


@expected
def stream_fetch_sessions(data):
    for run, fetches in group_by(data.fetches, lambda fetch: fetch.run_id).items():
        sessions = [[fetches[0]]]
        for prev_fetch, fetch in pairwise(fetches):
            if fetch.fetched_at - prev_fetch.fetched_at > timedelta(minutes=5):
                sessions.append([])
            sessions[-1].append(fetch)
        for session in sessions:
            yield run, session[0].fetched_at, session[-1].fetched_at, len(session), sum(
                f.failed for f in session
            )


@expected
def stream_retry_match(data):
    for failure in (fetch for fetch in data.fetches if fetch.failed):
        successful = (fetch for fetch in data.pages[failure.page] if fetch.good)
        delays = (
            (f.fetch_id, (f.fetched_at - failure.fetched_at).total_seconds())
            for f in successful
        )
        retry = next((pair for pair in delays if 0 < pair[1] <= 3600), (None, None))
        yield failure.fetch_id, *failure.page, *retry


@expected
def stream_state_alerts(data):
    for key, cards in data.sightings(lambda card: card.key in data.bills).items():
        bill = data.bills[key]
        newer_cards = (card for card in cards if card.fetch.fetched_at > bill.stored_at)
        for state, state_cards in group_by(
            newer_cards, lambda card: filled(card.labels.get("Estado"))
        ).items():
            if state not in (None, bill.labels.get("Estado")):
                yield key, state, bill.labels.get("Estado"), state_cards[
                    0
                ].fetch.fetched_at


@expected
def bill_families(data):
    edges = (
        (k, b.labels.get(n))
        for k, b in data.bills.items()
        for n in ("Reproduce", "Tratado con")
    )
    components = find_connected_components(
        data.bills, (edge for edge in edges if edge[1])
    )
    for key in data.bills:
        members = [member for member in components[key] if member in data.bills]
        yield key, min(members), len(members), any(
            data.bills[m].labels.get("Ley") for m in members
        )


@expected
def refiling_chains(data):
    parents = {key: bill.labels.get("Reproduce") for key, bill in data.bills.items()}
    for key in filter(parents.get, parents):
        visited, root = set(), key
        while parents.get(root) and root not in visited:
            visited.add(root)
            root = parents[root]
        if root in visited:
            yield key, None, None, None, None, True
            continue
        root_bill = data.bills.get(root)
        filed_on = data.bills[key].filed_on
        days = (
            (filed_on - root_bill.filed_on).days
            if filed_on and root_bill and root_bill.filed_on
            else None
        )
        yield key, root, len(visited), root_bill is not None, days, False


@expected
def keyword_cover(data):
    bills_by_keyword, covered = defaultdict(set), set()
    for key, bill in data.bills.items():
        for keyword in bill.tags:
            bills_by_keyword[keyword].add(key)
    for rank in range(1, 16):
        best = min(
            bills_by_keyword,
            key=lambda k: (-len(bills_by_keyword[k] - covered), k),
            default=None,
        )
        if best is None or bills_by_keyword[best] <= covered:
            return
        added = bills_by_keyword[best] - covered
        covered |= added
        yield rank, best, len(bills_by_keyword[best]), len(added), len(covered)


def find_related_partners(data, has_edge):
    adjacency = {name: set() for name in data.bills_of}
    for (a, bills_a), (b, bills_b) in combinations(data.bills_of.items(), 2):
        if has_edge(len(bills_a & bills_b), max(len(bills_a), len(bills_b))):
            adjacency[a].add(b)
            adjacency[b].add(a)
    return adjacency


@expected
def cosigner_groups(data):
    adjacency = find_related_partners(
        data, lambda n_shared, max_bills: n_shared >= 3 and 5 * n_shared >= max_bills
    )
    groups = find_connected_components(
        adjacency, ((a, b) for a in adjacency for b in adjacency[a])
    )
    for name, neighbours in adjacency.items():
        yield name, min(groups[name]), len(groups[name]), len(neighbours)


@expected
def cosigner_cores(data):
    adjacency = find_related_partners(data, lambda n_shared, _: n_shared >= 2)
    for name, core in compute_core_numbers(adjacency).items():
        yield name, len(adjacency[name]), core


@expected
def signer_name_clusters(data):
    def within_one_edit(a, b):
        prefix_length = next(
            (n for n, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b))
        )
        a, b = a[prefix_length:], b[prefix_length:]
        return a[1:] == b[1:] or a[1:] == b or a == b[1:]

    def normalise_name(name):
        return "".join(filter(str.isalpha, unicodedata.normalize("NFD", name))).upper()

    normalised = {
        name: normalise_name(name) for name in data.bills_of if normalise_name(name)
    }
    edges = (
        pair
        for pair in combinations(normalised, 2)
        if within_one_edit(*map(normalised.get, pair))
    )
    clusters = find_connected_components(data.bills_of, edges)
    for name, bills in data.bills_of.items():
        canonical_name = min(
            clusters[name], key=lambda other: (-len(data.bills_of[other]), other)
        )
        yield name, len(bills), canonical_name, len(clusters[name])
