"""Write copies of the smallest tables with edge-case rows added. All added rows and corrupted values are synthetic."""

import random
from datetime import UTC, datetime
from math import inf, nan
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NOON = datetime(2024, 6, 1, 12, tzinfo=UTC)
EDGE_CASE_STRINGS = [
    None,
    "",
    " ",
    "a,b",
    'say "x"',
    "two\nlines",
    " padded ",
    "Unknown",
    "é",
    "e\u0301",
    "\U0001f600",
]
EDGE_CASE_NUMBERS = [None, nan, inf, -inf, 0.0, -0.0, -1.0, -999.25]

HORIZON_HEADER = "VS_APPROX_adjusted,HORIZON_Z_adjusted"
EDGE_CASE_FILES = {
    "data/train_raw/_a.csv": "VS_APPROX_adjusted,HORIZON_Z_adjusted\n0,1\n1500,7\n",
    "data/train_raw/.b.csv": "HORIZON_Z_adjusted,VS_APPROX_adjusted\n2,0\n3,1000\n",
    "data/train_raw/zero.csv": "",
    "data/logs/_old/c.csv": "WELL,GR\nold well,80\n",
    "data/logs/.d.csv": "WELL,GR\nhidden well,90\n",
    "data/logs/zero.csv": "",
    "data/windows/_old/.e.csv": "geology_id,-1,0,100\ng_0123456789,1,0,2\n",
    "data/windows/zero.csv": "",
    "data/train_raw/long well.csv": f"\ufeff\r\n{HORIZON_HEADER}\r\n0,1\r\n\r\n 5 ,+2e0\r\n5,4\r\n5,4\r\n3300.5,-.5",
    "data/train_raw/words.csv": (
        f'{HORIZON_HEADER}\n1,inf\n1e999,2\n0x1,2\n1d,2\n NaN,1\nNaN,1\n"3","4."\n,\n \n1,2,3\n'
    ),
    "data/train_raw/twice.csv": f'note,HORIZON_Z_adjusted,{HORIZON_HEADER}\n"a ""b"",\nc",1,2,x\n"",3,"4\n",x\n',
    "data/train_raw/lower.csv": f"{HORIZON_HEADER.lower()}\n1,2\n",
    "data/train_raw/header.csv": HORIZON_HEADER,
    "data/train_raw/empty.csv": "",
    "data/train_raw/blank.csv": "\ufeff\n\r\n",
    "data/train_raw/unread.csv": None,
    "data/train_raw/upper.CSV": f"{HORIZON_HEADER}\n1,2\n",
    "data/train_raw/old/deep.csv": f"{HORIZON_HEADER}\n1,2\n",
    "data/logs/a/b/ñ.csv": "Facies,well,GR,gr,x\n 1 , W 1 ,2,x,\n1.0,W,2,,\n9223372036854775808,W,2,,\n,NaN,  ,,\n",
    "data/windows/w/odd.csv": 'geology_id,-0,007,-1_x,-1,-1_y,1234567890,+1,"2\n",3,,100_y\n',
    "data/windows/both.csv": "5,100_x,100,-2,geology_id\n1,2,3,4,g\n1,NaN,x, ,\ndeep,2,3,4,g\n1,2\n",
    "data/windows/far.csv": "geology_id,301\ng,1\n",
    "types.csv": "a,b,c,FLUID,,a\n1,1,x,oil,\n-2,9223372036854775808\n+3,2,,oil,y,z,surplus\n4,1\n5,1\n6,1,,,,late\n",
    "train.csv": "label\nNaN\n\nshale\n",
}


def _corrupt_rows(rows, protected_columns, chance, corruption_rate=0.1):
    for row in rows:
        for column, value in row.items():
            if column not in protected_columns and chance.random() < corruption_rate:
                edge_cases_by_type = {float: EDGE_CASE_NUMBERS, str: EDGE_CASE_STRINGS}
                row[column] = chance.choice(edge_cases_by_type.get(type(value), [None]))
    return rows


def _mutate_horizon_points(rows, chance):
    wells = {
        "one.csv": [(3.5, 1.0)],
        "none.csv": [(nan, 1.0), (1.0, None), (inf, inf)],
        "level.csv": [(0.0, 2.0), (-0.0, 4.0), (902.0, 3.0)],
        "ñ gap.csv": [(60_000.25, -40.0), (-0.3, 7.0), (0.7, 8.0), (0.71, 90.0)],
        "dense.csv": [
            (round(chance.uniform(-3, 2100), 1), chance.gauss(0, 5))
            for _ in range(4000)
        ],
    }
    extra_rows = [
        {
            "file_name": name,
            "line_no": 3 * i,
            "vs_approx_adjusted": x,
            "horizon_z_adjusted": z,
            "picked_at": None,
        }
        for name, points in wells.items()
        for i, (x, z) in enumerate(points)
    ]
    return rows + extra_rows + extra_rows[:9] + [extra_rows[4]] * 50


def _mutate_windows(rows, chance):
    position_columns = [column for column in rows[0] if column.startswith("pos_")]
    ids = [
        *EDGE_CASE_STRINGS,
        "#first",
        "a\r\nb",
        "back\\slash",
        "g_0123456789\n",
        "g_ABCDEF0123",
        rows[0]["geology_id"],
    ]
    extra_rows = [
        {**chance.choice(rows), "row_id": -i, "geology_id": geology_id}
        for i, geology_id in enumerate(ids, 1)
    ]
    nan_row = {**rows[1], **dict.fromkeys(position_columns, nan), "row_id": -100}
    return (
        rows
        + _corrupt_rows(extra_rows, {"row_id", "geology_id"}, chance, 0.02)
        + [nan_row]
    )


def _make_log_mutator(key_column):
    def mutate(rows, chance):
        duplicates = [{**rows[0], key_column: -i} for i in range(1, 13)]
        return (
            _corrupt_rows(rows, {key_column, "lithology"}, chance)
            + duplicates
            + [{key_column: -100}]
        )

    return mutate


def _mutate_class_scores(rows, chance):
    probs_by_class = {
        "Shale": [0.2, 0.7, inf],
        "Coal": [-0.5, nan],
        None: [0.9],
        "Salt": [0.7],
    }
    entries = [
        {"lithology": name, "p": p}
        for name, values in probs_by_class.items()
        for p in values
    ]
    extra_rows = [
        {
            "sample_id": sample_id,
            "result_set": result_set,
            "model": "odd",
            "predicted": chance.choice(["Shale", "Salt", None]),
            "probs": [*chance.choices(entries, k=chance.randrange(5)), None],
            "scored_at": None,
        }
        for sample_id in sorted({row["sample_id"] for row in rows} | {-7})
        for result_set in chance.sample([-1, 4], chance.randint(1, 2))
    ]
    return rows + extra_rows + extra_rows[:20]


def _mutate_forecast_scores(rows, chance):
    overrides = [("lonely", 1, 1.0), ("blank", 1, 2.0), ("blank", 2, inf)]
    extra_rows = [
        rows[0] | dict(zip(("model", "result_set", "prediction"), values))
        for values in overrides
    ]
    return rows + extra_rows + rows[:10]


def _files(rows, chance):
    return rows + [
        {"file_path": path, "modified_at": NOON, "file_text": text}
        for path, text in EDGE_CASE_FILES.items()
    ]


TABLE_MUTATORS = {
    "horizon_points": _mutate_horizon_points,
    "dataset_files": _files,
    "train_windows": _mutate_windows,
    "test_windows": _mutate_windows,
    "facies_log": _make_log_mutator("row_id"),
    "lithology_log": _make_log_mutator("sample_id"),
    "lithology_test": _make_log_mutator("sample_id"),
    "class_scores": _mutate_class_scores,
    "forecast_scores": _mutate_forecast_scores,
}


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> str:
    for name, mutate in TABLE_MUTATORS.items():
        table = pq.read_table(source_dir / f"{name}.parquet")
        rng = random.Random(name)
        rows = mutate(table.to_pylist(), rng)
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )
    return str(target_dir)


def write_truncated_tables(source_dir: Path, target_dir: Path, n_rows: int) -> str:
    for name in TABLE_MUTATORS:
        pq.write_table(
            pq.read_table(source_dir / f"{name}.parquet").slice(0, n_rows),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)
