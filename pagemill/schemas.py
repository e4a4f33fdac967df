"""Explicit schemas for every table that the jobs read. Schema inference is never used."""

_META_SCHEMA = "array<struct<etiqueta:string,valor:string>>"
_CHILD_ROWS_SCHEMA = "array<map<string,string>>"

TABLE_SCHEMAS = {
    # One row per line of a saved parameter sheet.
    "search_params": """
        sheet_id bigint, row_no int, param string,
        text_value string, number_value double, date_value date
    """,
    # One row per fetcher run; sheet_id is null for a full harvest.
    "harvest_runs": "run_id bigint, sheet_id bigint, started_at timestamp_ntz",
    # One row per landed result page; rows with the same fetch_id are duplicates.
    "result_pages": """
        fetch_id bigint, run_id bigint, keyword string, page_no int, url string,
        fetched_at timestamp_ntz, landed_at timestamp_ntz, html string
    """,
    # One row per file in the directories of column-oriented JSON records.
    "record_files": "file_path string, modified_at timestamp_ntz, body string",
    # The bill store. In its three child tables, rows with the same (expediente, ord) are duplicates.
    "bills": f"""
        expediente string, stored_at timestamp_ntz, tipo string, titulo string, meta {_META_SCHEMA},
        link_url string, sumario string, keywords array<string>
    """,
    "bill_signers": "expediente string, ord int, firmante string, distrito string, bloque string",
    "bill_referrals": "expediente string, ord int, comision string",
    "bill_steps": """
        expediente string, ord int, camara string, movimiento string, fecha string, resultado string
    """,
}

CHILD_TABLE_NAMES = ("bill_signers", "bill_referrals", "bill_steps")

# Composite key of a result page.
PAGE_KEY = "run_id bigint, keyword string, page_no int"

# A bill parsed from one card, with its fetch metadata. Child rows are header-to-cell maps, so new
# columns on the site are preserved. `other_cells` holds any unmapped cells from a record file.
OTHER_CELLS = "array<struct<ord:int,column_name:string,cell:string>>"
RECORD = f"""
    expediente string, keywords array<string>, tipo string, titulo string, link string,
    sumario string, meta {_META_SCHEMA},
    firmantes {_CHILD_ROWS_SCHEMA}, giros {_CHILD_ROWS_SCHEMA}, tramites {_CHILD_ROWS_SCHEMA},
    other_cells {OTHER_CELLS}, fetched_at timestamp_ntz, fetch_id bigint, card_pos int, anio int
"""

# A stored bill with its child rows nested as arrays.
BILL_DOCUMENT = f"""
    {TABLE_SCHEMAS["bills"]},
    firmantes array<struct<ord:int,firmante:string,distrito:string,bloque:string>>,
    giros array<struct<ord:int,comision:string>>,
    tramites array<struct<ord:int,camara:string,movimiento:string,fecha:string,resultado:string>>,
    anio int
"""

# One file inside a yearly archive.
ARCHIVE_MEMBER = "file_name string, body string, anio string"
