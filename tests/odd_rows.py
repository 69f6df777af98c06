"""Edge-case rows for every input table. All data is synthetic, including the malformed and corrupted text."""

import json

from tests.support import day, make_raw_row

BOM = "\N{ZERO WIDTH NO-BREAK SPACE}"
WIDE_SPACE = "\N{IDEOGRAPHIC SPACE}"
VALID_ITEM_JSON = '{"id":"g","fid":"odd"}'
MALFORMED_JSON = [
    "",
    " ",
    f"[{VALID_ITEM_JSON}] trailing",
    f"[{VALID_ITEM_JSON}]]",
    f"[{VALID_ITEM_JSON}],[1]",
    f'[{VALID_ITEM_JSON}],"more":1',
    f'{{"data":[{VALID_ITEM_JSON}]}}}}',
    f'{{"data":[{VALID_ITEM_JSON}]}}{{"data":[]}}',
    f"[{VALID_ITEM_JSON},]",
    f"[{VALID_ITEM_JSON}",
    f"[{VALID_ITEM_JSON},NaN]",
    f"[{VALID_ITEM_JSON},01]",
    f"[{VALID_ITEM_JSON},1.]",
    f'[{VALID_ITEM_JSON},"raw\ttab"]',
    f'[{VALID_ITEM_JSON},"\\x"]',
    "[{'id':'g','fid':'odd'}]",
    f"{BOM}{BOM}[{VALID_ITEM_JSON}]",
    "review_id,facility_id\ng,odd\n",
]
JSON_WITHOUT_ITEMS = [
    "null",
    "7",
    '"[]"',
    "{}",
    "[]",
    '{"data":[]}',
    f'{{"data":{VALID_ITEM_JSON}}}',
    '{"data":"[{}]"}',
]
RATINGS = [
    "4",
    '"4"',
    '" 4 "',
    '"+04"',
    "-0",
    "4.0",
    "4e0",
    '"4/5"',
    "true",
    '{"v":4}',
    '"\\t4"',
    "9223372036854775808",
]
DATES = [
    "2026-4-3",
    "2026-02-30",
    "2026-04",
    "2026-04-03T10:00:00",
    " 2026-04-03",
    "0000-01-01",
    "1500-01-01",
]
TEXTS = [
    "",
    " ",
    "{x}",
    "[1]",
    "~",
    "~4.5",
    'a "{ b\r\n\\ c ',
    "😀 \x1f \x7f é",
    "#hash",
    "\\N",
    "null",
    "\r",
    '""',
]
ITEM_WITHOUT_ID = {
    "fid": "odd",
    "text": "寿司 😀 \x1b / \\uD83D",
    "{k": [None, {"~": "~"}],
    "score": 0.5,
}

REVIEW_PAYLOADS = [
    None,
    *MALFORMED_JSON,
    *JSON_WITHOUT_ITEMS,
    f'{BOM} \n[null, 1.50, "{{}}", [{VALID_ITEM_JSON}], {{}}, {VALID_ITEM_JSON}, {VALID_ITEM_JSON}] ',
    '[{"id":1.50,"gid":1E+2,"text":-0.0},{"id":true,"gid":123456789012345678901234567890},{"gid":-0,"n":1e999}]',
    '[{"review_id":"","review_gid":{"a":1},"id":"third","facility_id":[],"input":"text","url":"http://u"}]',
    '[{"id":"nested","input":{"fid":{"x":1},"url":"http://in"},"url":"http://out","text":{"a":1},"comment":"c"}]',
    '[{"ID":"upper","input":[{"fid":"x"}],"fid":"odd","Text":"t"},{"id":"homeless","input":null}]',
    '[{"id":"escaped","fid":"odd","text":"' + "\\u" + '007b}"}, "' + "\\u" + '007B}"]',
    *(
        f'[{{"id":"r{n}","fid":"odd","rating":{text},"review_rating":2}}]'
        for n, text in enumerate(RATINGS)
    ),
    [
        {"id": f"d{n}", "fid": "odd", "review_date": text}
        for n, text in enumerate(DATES)
    ],
    [
        {"id": f"s{n}", "fid": "odd", "timestamp": text, "date": "2026-04-09 x"}
        for n, text in enumerate(DATES)
    ],
    [
        {"id": text or "empty", "fid": "odd", "text": text, "review": "other"}
        for text in TEXTS
    ],
    json.dumps([ITEM_WITHOUT_ID], indent=2),
    json.dumps({"data": [ITEM_WITHOUT_ID]}, ensure_ascii=False, separators=(",", ":")),
    [{"id": "tie", "fid": "odd", "text": "one"}],
    [{"id": "tie", "fid": "odd", "text": "two"}],
]
FACILITY_PAYLOADS = [
    None,
    *MALFORMED_JSON[:4],
    [
        {},
        None,
        {"name": "No Id"},
        {"fid": "", "place_id": "p", "url": "", "maps_url": "http://m", "type": ["a"]},
    ],
    [
        {
            "facility_id": "odd",
            "name": "Ｃａｆｅ Odd",
            "address": "1-2-3 Main",
            "category": "",
            "type": "cafe",
        }
    ],
    [
        {"facility_id": f"chain{n:02}", "gid": f"chain{(n * 7 + 3) % 40:02}"}
        for n in range(40)
    ],
    [{"gid": 42, "fid": "😀"}, {"place_id": "42", "url": "ｚ"}],
]
REQUEST = {"url": "http://search", "zone": "z", "facility_id": "odd"}
ITEMS = [
    {"id": "g", "author": {"name": "x"}, "user": {"name": "u"}},
    None,
    {"id": "g"},
    {"user": "u", "name": 1.0},
]
RESPONSES = [
    ITEMS,
    {"reviews": [], "organic": ITEMS},
    {"reviews": {"count": 1}, "place": "closed", "organic": "none", "results": ITEMS},
    {"place": {"reviews": ITEMS}, "data": [{"id": "unseen"}]},
    {
        "place": [{"reviews": ITEMS}],
        "data": [{"id": f"deep{n}", "url": "http://item"} for n in range(12)],
    },
    {"error": "blocked 😀"},
    *("404", 404, 4.5, True, None, "", "{text}\n", "~"),
]
SEARCH_PAYLOADS = [
    *MALFORMED_JSON[:4],
    [{"request": REQUEST, "response": ITEMS}],
    *({"response": response, "request": REQUEST} for response in RESPONSES),
    {"request": "text", "response": [{"id": "a"}, {"id": "b", "url": "http://item"}]},
    {"request": {"url": 5, "facility_id": "", "zone": {}}, "response": ITEMS},
    {"request": {"url": ""}, "response": ITEMS},
]

FILES = [
    *((f"broken{n}.json", "1", text.encode()) for n, text in enumerate(MALFORMED_JSON)),
    *(
        (f"list{n}.csv", "1", text.encode())
        for n, text in enumerate(
            ["", BOM, "\na", f' ,"{WIDE_SPACE}\n"\na', '"""', ",a"]
        )
    ),
    ("scalar.JSON", "走 行/²😀_", f"{BOM} 1 ".encode()),
    ("long.json", "--" + "x" * 119 + "--y", f"[{VALID_ITEM_JSON}]".encode()),
    ("copy/a.json", "a b", b'[{"id":"landed","fid":"odd"}]'),
    ("copy/b.json", "a-b", b'[{"id":"landed","fid":"odd"}]'),
    ("punctuation.json", "-_./ ", b"{}"),
    ("dir.json/.json", "1", b"{}"),
    ("dots..json", "1", b"{}"),
    ("wide.json", "1", "{}".encode("utf-16")),
    ("surrogate.csv", "1", b"a\xed\xa0\x80"),
]


def make_manifest(name: str, **overrides) -> bytes:
    defaults = {
        "dataset_kind": "reviews",
        "source_run_id": "1",
        "extracted_at": "2026-04-03T09:15:00Z",
    }
    return json.dumps({**defaults, "gcs_uri": f"gs://odd/{name}", **overrides}).encode()


TIMES = [
    "2026-04-03T09:15:00.25+09:00",
    "2026-04-03 09:15",
    "20260403T091500Z",
    "2026-04-03",
    "2026-02-30T00:00:00",
    5,
]
MANIFESTS = {
    "a b+é%.json": BOM.encode()
    + make_manifest("a b+é%.json", byte_size=24, sha256="ABC"),
    "located.json": make_manifest(
        "",
        gcs_uri="",
        bucket=" odd ",
        object_name=f"{WIDE_SPACE}n",
        dataset_kind=" facilities\n",
    ),
    "foreign.json": make_manifest(
        "", gcs_uri="s3://odd/x", raw_object_uri="gs://odd/x", byte_size=24.0
    ),
    "nowhere.json": make_manifest("", gcs_uri=None, bucket="odd", source_run_id=1.5),
    "kind.json": make_manifest("kind.json", dataset_kind="Reviews", byte_size="24"),
    "runless.json": make_manifest("runless.json", source_run_id=[1]),
    "array.json": b"[]",
    "trailing.json": make_manifest("trailing.json") + b"}",
    "wide.json": "{}".encode("utf-16"),
    **{
        f"time{n}.json": make_manifest(f"time{n}.json", extracted_at=timestamp)
        for n, timestamp in enumerate(TIMES)
    },
}
OBJECTS = {
    **{name: f"[{VALID_ITEM_JSON}]".encode() for name in MANIFESTS},
    **{f"{name}.manifest.json": content for name, content in MANIFESTS.items()},
    **{
        f"{name}.manifest.json": make_manifest(name)
        for name in (
            "empty.json",
            "binary.json",
            "gone.json",
            "kind.json.manifest.json",
        )
    },
    "empty.json": b"",
    "binary.json": b"\xff",
    "alone.json": b"[]",
}
REPLAYS = [
    *((f"gs://odd/{name}", None) for name in OBJECTS),
    ("gs://odd/a%20b+%C3%A9%.json", ""),
    ("gs://odd/a%2520b+é%.json", None),
    ("gs://od%64/empty.json", None),
    ("gs://odd/alone.json", "gs://odd/gone%2Ejson.manifest.json"),
    ("gs://odd/alone.json", "odd/gone.json.manifest.json"),
    *(
        (uri, None)
        for uri in ("", "gs://odd", "gs://odd/", "gs:///x", "GS://odd/empty.json")
    ),
]

INTAKE_CSVS = {
    "quotes.csv": f'{BOM}id,web,note\r\n1,"http://a,b","x\r\ny"\r\n\r\n2,"say ""hi"""tail"s,\\\r'
    + ' \r""\n,,\n3,a"b,c,d\n4,"open\n5,x',
    "cases.CSV": f"WEB,web,Web,GoogleMap,ID\nA,B,C,,1\nA,,C,,2\nA,,,,3\nA,B,C,{WIDE_SPACE},4\nA, B ,C,, \n",
    "fids.csv": "name,code,other\nx, 0XAB:0xcd ,0x1:0x2\ny,0x:0x1,\n",
    "late_fid.csv": "name\n" + "x\n" * 20 + "0x1:0x2\n",
    "areas.csv": "住所,Address\n東京 *~+&,\n,\n, a/b \n",
    "long.csv": "url\n" + "".join(f"http://{n % 150}\n" for n in range(192)),
    "headless.csv": "\nweb\nhttp://a\n",
    "only_header.csv": "web",
    "empty.csv": "",
    "list.txt": "web\nhttp://a\n",
}
RANGES = [
    {"start_row": 64, "row_limit": 2},
    {"start_row": 192},
    {"start_row": 193},
    {"start_row": 0},
    {"start_row": -(2**63)},
    {"row_limit": 0},
    {"start_row": 2, "row_limit": 2**63 - 1},
    {"start_from_batch": 3, "rows_per_batch": 64, "start_row": 0},
    {"start_from_batch": 2},
    {"start_from_batch": 0, "rows_per_batch": -5},
    {"start_from_batch": 2**62, "rows_per_batch": 2**62},
]
RUNS = [
    *(
        {
            "csv_path": "long.csv",
            "workflow_type": "reviews",
            "skip_column": "URL",
            **bounds,
        }
        for bounds in RANGES
    ),
    *(
        {
            "csv_path": path,
            "workflow_type": workflow,
            "skip_column": skip_column,
            "search_query": query,
            "days_back": days,
        }
        for path in (*INTAKE_CSVS, "absent.csv")
        for workflow in (
            "reviews",
            "reviews_sequential",
            "facility",
            "serp_relevance",
            "Reviews",
        )
        for skip_column, query, days in (
            (None, None, 3),
            ("", "", None),
            ("", f"歯科{WIDE_SPACE}", 0),
        )
    ),
]

PATHS = [
    "results/a.csv",
    f"{WIDE_SPACE}.\\settings//b.CSV",
    "/results/a.csv",
    "results/../a.csv",
    "other/a*.txt",
    "./",
    " ",
]
PATHS += [
    "results/.csv",
    "results/a.",
    "results/a.b.c*",
    "results/v1.2/a/",
    "results",
    "",
    None,
    5,
    ["results/a.csv"],
]
COUNTS = [
    1,
    "+3",
    f" 4{WIDE_SPACE}",
    0,
    "-2",
    3.0,
    True,
    "3.0",
    "1_0",
    " ",
    10**30,
    "",
    [],
    {},
]
BODIES = [
    None,
    "/RUN-REVIEWS",
    "/run-reviews then /run-facility",
    '/run-reviews ```json {"open": 1}',
    *(
        f"/run-reviews-sequential ```JSON{block}``` ```json {{}}```"
        for block in ("", "[]", "{} x", "{'a':1}", "NaN")
    ),
    f'/run-reviews\r\n```json{WIDE_SPACE}{{"workers":0,"é":{{"b":1,"a":[{{"d":1,"c":"~"}}]}},'
    + '"workers":2,"😀":1,"ｚ":1}\r\n```',
    *(
        f"{command}\n```json\n{json.dumps(params)}\n```"
        for command in ("/run-facility", "/run-reviews", "/run-reviews-relevance")
        for params in (
            *(
                {
                    "output_file": path,
                    "custom_settings": {"review_file": path, "address_csv_path": path},
                }
                for path in PATHS
            ),
            *(
                {"workers": count, "max_parallel_jobs": count, "custom_settings": count}
                for count in COUNTS
            ),
        )
    ),
]
EVIDENCE = [
    *MALFORMED_JSON[:4],
    "[]",
    "{}",
    '{"preflight":null,"exports":[],"exceptions":{},"extract":"text","issueops":{"commands":"/run-reviews"}}',
    '{"exports":"{}","exceptions":"[]","load_transform":{"transform_run_id":"x","raw_load_job_id":" ","run_id":5}}',
    '{"exports":{"fact_reviews":null,"dim_facilities":{"run_id":" 7\\n","gcs_uri":"gs://"}},"exceptions":[ ]}',
    '{"compatibility_audit":{"run_transform":"true","fail_on_diff":true}}',
    '{"exceptions":[null],"issueops":{"commands":[1]}}',
    '{"preflight":{"summary_url":"https://code.example/team/reviews/actions/runs/1/"},"extract":{},"extract":[]}',
]


def _make_raw_rows(payloads: list, kind: str) -> list[dict]:
    rows = [
        make_raw_row(payload, kind, fetched=2.99, loaded=26) for payload in payloads
    ]
    return [
        *rows,
        rows[-1],
        make_raw_row(f"[{VALID_ITEM_JSON}]", kind.title(), fetched=50),
    ]


EDGE_CASE_ROWS = {
    "raw_reviews": _make_raw_rows(REVIEW_PAYLOADS, "reviews"),
    "raw_facilities": _make_raw_rows(FACILITY_PAYLOADS, "facilities"),
    "raw_serp_responses": _make_raw_rows(SEARCH_PAYLOADS, "serp_relevance"),
    "extract_files": [
        {
            "source_file": path,
            "source_run_id": run_id,
            "dataset_kind": "reviews",
            "extracted_at": day(1),
            "file_bytes": content,
        }
        for path, run_id, content in FILES
    ],
    "bucket_objects": [
        {
            "object_uri": f"gs://odd/{name}",
            "object_bytes": content,
            "written_at": day(n % 5),
        }
        for n, (name, content) in enumerate(OBJECTS.items())
    ],
    "replay_requests": [
        {
            "replay_id": -n,
            "raw_uri": uri,
            "manifest_uri": manifest_uri,
            "requested_at": day(40),
        }
        for n, (uri, manifest_uri) in enumerate(REPLAYS, 1)
    ],
    "intake_files": [
        {"csv_path": path, "csv_text": text} for path, text in INTAKE_CSVS.items()
    ],
    "intake_runs": [{"run_id": -n, **run} for n, run in enumerate(RUNS, 1)],
    "legacy_reviews": [
        {"csv_path": "odd.csv"},
        {"csv_path": "odd.csv", "review_id": "g", "facility_id": "odd"},
    ],
    "legacy_facilities": [
        {"csv_path": "odd.csv", "facility_name": name, "address": address}
        for name in ("cafe odd", f"CAFE{WIDE_SPACE}Ｏd", " ", None)
        for address in ("1-2-3main", "1-2-3 Ma😀n!", "9-9-9 Main", None)
    ],
    "job_requests": [
        {"request_id": -n, "request_body": body, "created_at": day(0)}
        for n, body in enumerate(BODIES, 1)
    ],
    "release_evidence": [
        {"evidence_id": -n, "evidence_json": text, "submitted_at": day(0)}
        for n, text in enumerate(EVIDENCE, 1)
    ],
    "snapshot_replies": [{"reply_id": -1, "url": "", "recorded_at": day(0)}],
    "serp_replies": [{"reply_id": -1, "url": "", "recorded_at": day(0)}],
}
