"""Small input tables covering edge cases. All data is synthetic."""

import random
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from edgewarden.sources.store import EDGE_SCHEMA, VERTEX_SCHEMA
from edgewarden.sources.tables import SCHEMAS

TABLE_SCHEMAS = {
    **SCHEMAS,
    "store_vertices": VERTEX_SCHEMA,
    "store_edges": EDGE_SCHEMA,
    "numeric_vertices": VERTEX_SCHEMA.replace("long_id BIGINT, ", ""),
    "numeric_edges": EDGE_SCHEMA.replace("out_long_id BIGINT, in_long_id BIGINT, ", ""),
}

PLAIN_LABELS = ["", "", "", None, "vis1", "vis22", "vis1&vis22", "sealed|(vis1&vis22)"]
EDGE_CASE_LABELS = (
    "sealed vis11 VIS1 a.b&vis1 ((((((vis1|x)))))) staff|vis1 vis1|vis1".split()
)
MALFORMED_LABELS = [
    " vis22",
    "vis1\n",
    *"vis1&vis22|staff vis1)&(vis1 () # vís1 vis1&".split(),
]
WORDS = ["ash", "Ash", "BIRCH", "cedar", "Ärger", "дуб", "橡木", "４２", "a_b", "🌱"]
VALUES = {
    "type": ["user", "user", "user", "product", "product", "User", None],
    "name": ["Ada", " Bo ", "", "line\nbreak", 'quote"\\', None],
    "age": [
        "16",
        "15",
        "40",
        "40",
        "-3",
        " 31",
        "31\n",
        "1e3",
        "４２",
        "1234567890",
        "20.0",
        None,
    ],
    "price": ["2.5", "10", "0", "-1.25", "n/a", "1.", None],
    "weight": ["0.5", "2", "0", "-1", "NaN", "Infinity", "1e3", "0.1234567891"],
    "quantity": ["1", "3", "0", "-2", "2.5", "999999999"],
    "rating": ["1", "2", "4", "5", "0", "6", "4.0"],
}
EDGE_LABELS = (
    ["follows"] * 4 + ["bought"] * 5 + ["member_of", "unit_of", "rated", "Follows"]
)
POSITIONS = [
    "professor",
    "postdoc",
    "postdoc",
    "doctoral",
    "engineer",
    "Postdoc",
    "",
    None,
]
USERS = {
    "root": "vis1,vis22,staff,a.b",
    "loader": "vis22,vis1",
    "guest": "",
    "newcomer": None,
    "sloppy": "vis1,,vis1, vis22,Staff,#,",
    "counsel": "sealed,aXb",
}
REQUEST_USERS = [*USERS, "stranger", None]
SEARCHES = [
    "ash",
    "ASH birch",
    "ash, ash",
    "ärger дуб",
    "橡木",
    "b a",
    "user",
    "?!",
    "",
    None,
]
START = datetime(2024, 10, 30, 1, 30, 0, 123456)


def write_parquet_tables(data_dir: Path, tables: dict[str, list[dict]]) -> str:
    """Write each list of rows to ``<data_dir>/<name>.parquet``."""
    for name, rows in tables.items():
        write_parquet_file(data_dir / f"{name}.parquet", name, rows)
    return str(data_dir)


def write_parquet_file(path: Path, table_name: str, rows: list[dict]) -> None:
    """Write one Parquet file with the schema of ``table_name``; missing values are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    schema = to_arrow_schema(StructType.fromDDL(TABLE_SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, malformed text and skewed keys."""
    rng = random.Random(seed)
    pick = rng.choice

    def pick_skewed(choices):
        return choices[0] if rng.random() < 1 / 3 else pick(choices)

    def pick_visibility():
        return pick(
            pick(
                [PLAIN_LABELS] * 8
                + [EDGE_CASE_LABELS, EDGE_CASE_LABELS, MALFORMED_LABELS]
            )
        )

    def pick_timestamp():
        return START + timedelta(hours=24 * rng.randrange(4))

    def make_entry(name):
        text = pick([" ", ", ", "\t"]).join(
            pick_skewed(WORDS) for _ in range(rng.randrange(6))
        )
        return {
            "name": name,
            "prop_key": pick(["", "alt", None]),
            "value_type": pick(["string", "int", None]),
            "value_text": pick(VALUES.get(name, [text])),
            "visibility": pick_visibility(),
        }

    def make_element(row_key, names, **columns):
        extra_names = rng.choices(
            [*names, "body", "body", "", None], k=rng.randrange(4)
        )
        entries = [make_entry(name) for name in [*names, *extra_names]] + pick(
            [[], [], [None]]
        )
        rng.shuffle(entries)
        properties = pick([entries] * 12 + [None, []])
        common = {
            "visibility": pick_visibility(),
            "properties": properties,
            "written_at": pick_timestamp(),
        }
        return {"row_key": row_key, **common, **columns}

    keys = [f"v{n}" for n in range(44)] + ["", "a b,ü", "e1", "\U0001f331", "￮"]
    long_ids = {key: 2**60 + n for n, key in enumerate(keys)}
    long_ids |= {
        "v5": None,
        "v6": 2**60 + 7,
        "v8": 2**60 + 7,
        "v9": -(2**63),
        "v10": 2**63 - 1,
    }
    long_ids |= {"\U0001f331": 5, "￮": 5}

    def make_vertex(key):
        return make_element(
            key, ["type", "name", "age", "price"], long_id=long_ids.get(key)
        )

    def make_edge(row_key, endpoint_keys=(*keys, "gone")):
        out_key = pick_skewed(endpoint_keys[1:])
        in_key = pick_skewed(endpoint_keys)
        out_id, in_id = (
            pick([long_ids.get(k, 99)] * 18 + [None, 77]) for k in (out_key, in_key)
        )
        return make_element(
            row_key,
            ["weight", "quantity", "rating"],
            label=pick(EDGE_LABELS * 2 + ["same_as"]),
            out_key=out_key,
            in_key=in_key,
            out_long_id=out_id,
            in_long_id=in_id,
        )

    def pick_target():
        kind = pick(["vertex"] * 6 + ["edge"] * 8 + ["Vertex", None])
        existing_keys = keys[:12] if kind == "vertex" else [f"e{n}" for n in range(25)]
        return {
            "kind": kind,
            "row_key": pick_skewed([*existing_keys, "new1", "new2", "e1", None]),
        }

    def make_change(change_id):
        changed_at = pick_timestamp()
        delay = timedelta(hours=pick([0, 1, 24]), microseconds=pick([0, 1]))
        # Populate both vertex and edge columns, so readers must ignore those that do not apply.
        row = {
            **make_edge(None),
            **pick([{}, make_vertex("v3")]),
            **pick_target(),
            "long_id": 12,
        }
        row |= pick([{}] * 12 + [{"label": None}, {"in_key": None}])
        op = pick(["put"] * 9 + ["delete"] * 3 + ["PUT", None])
        timestamps = {"changed_at": changed_at, "logged_at": changed_at + delay}
        return {**row, "change_id": change_id, "op": op, **timestamps}

    def make_update(update_id):
        element_key = pick_target()
        name = pick(["age", "x", None])
        return {
            "update_id": update_id,
            **element_key,
            **make_entry(name),
            "updated_at": pick_timestamp(),
        }

    def make_request(request_id):
        user = pick_skewed(REQUEST_USERS)
        return {
            "request_id": request_id,
            "user_name": user,
            **pick_target(),
            "requested_at": START,
        }

    def with_duplicates(rows):
        rows = rows + [pick_skewed(rows) for _ in range(len(rows) // 3)]
        rng.shuffle(rows)
        return rows

    def make_link(src, dst):
        return {
            "src": src,
            "dst": dst,
            "relation": pick(["mentors", "peer", "", None]),
            "weight": pick([1, 2, 3, 7, 0, 0, None, -4, 2_000_000_000]),
            "linked_at": pick([pick_timestamp(), pick_timestamp(), None]),
        }

    numeric_keys = [str(2**60 + n) for n in range(12)]
    numeric_keys += [f"+{2**60 + 1}", f"000{2**60 + 2}", "-0", "-12"]
    numeric_keys += [
        " 12",
        "12\n",
        "12.0",
        "",
        "٣",
        str(2**63),
        str(-(2**63)),
        "0" * 30 + "5",
    ]
    member_ids = [3, 0, *range(4, 28), -5, 2**40, 2**63 - 1]
    extra_pairs = [
        (7, 100),
        (100, 101),
        (101, 102),
        (200, 201),
        (201, 202),
        (202, 200),
        (300, 300),
    ]
    pairs = [
        (pick_skewed(member_ids[1:]), pick_skewed(member_ids)) for _ in range(130)
    ] + [(3, 4), *extra_pairs]
    vertices = [make_vertex(key) for key in keys]
    noop_change = {**vertices[20], "kind": "vertex", "op": "put", "change_id": 900}
    values = ["", None, "\\N", "NULL", "a\r\nb", "\x00\x01'\"", " ü "]
    tables = {
        "store_vertices": vertices,
        "store_edges": [make_edge(f"e{n}") for n in range(420)],
        "numeric_vertices": [make_vertex(key) for key in numeric_keys],
        "numeric_edges": [
            make_edge(f"e{n}", [*numeric_keys, "404"]) for n in range(380, 480)
        ],
        "user_auths": [
            {"user_name": name, "auths": auths} for name, auths in USERS.items()
        ],
        "store_changes": with_duplicates(
            [
                *map(make_change, range(120)),
                {**noop_change, "changed_at": START, "logged_at": START},
            ]
        ),
        "property_updates": with_duplicates([make_update(n) for n in range(90)]),
        "element_requests": with_duplicates([make_request(n) for n in range(90)]),
        "saved_searches": [
            {
                "search_id": n,
                "user_name": pick_skewed(REQUEST_USERS),
                "query_text": text,
            }
            for n, text in enumerate(SEARCHES * 2)
        ],
        "members": with_duplicates(
            [
                {"member_id": id, "name": pick(VALUES["name"]), "pos": pick(POSITIONS)}
                for id in member_ids[:20] * 2 + [400, 401, 200]
            ]
        ),
        "member_links": with_duplicates([make_link(src, dst) for src, dst in pairs]),
        "kv_pairs": with_duplicates(
            [
                {"pair_key": pick([1, None, -(2**31)]), "pair_value": value}
                for value in values
            ]
        ),
    }

    def make_document(element):
        fields = [
            e
            for e in element["properties"] or []
            if not e or e["visibility"] in PLAIN_LABELS
        ]
        corruption = pick(
            [{}] * 9 + [{"kind": "Edge"}, {"fields": fields[::-1]}, {"label": None}]
        )
        kind = "edge" if "label" in element else "vertex"
        return {**element, "kind": kind, "fields": fields or None, **corruption}

    documents = with_duplicates(
        [make_document(row) for row in vertices[3:] + tables["store_edges"][9:]]
    )
    tables["index_snapshot"] = [
        {**row, "document_id": n} for n, row in enumerate(documents)
    ]
    return tables
