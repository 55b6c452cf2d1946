"""Build a copy of the sample tables with synthetic edge-case rows that still conform to the schema."""

import random
import shutil

import pyarrow as pa
import pyarrow.parquet as pq

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "...",
    "\n",
    "\t\r\n",
    "\u00a0\u2009\u2028\u3000",
    "Ёлка,ТОРГ./\nторг и 25✔",
    "NAN nan NaN",
    'a"b\\c,"" d',
    "👍 🔥🔥 é й\u0306 №5 м²",
    "don't_stop-me   now!!! :-) <b> @me #tag 1,5/2 https://shop.example/a?b=1",
    "ΑΒΓ δεζ ABC123 1 2 3 A-B aB",
    "слово " * 3_000 + "конец",
    "-".join(["ab"] * 4_000),
]
EDGE_CASE_PARAMS = [
    None,
    "",
    " ",
    "-1",
    "10",
    "2",
    " x ",
    "X",
    "x",
    "missing",
    "～",
    "👍",
    "a\n",
]


def _rewrite_table(source_dir, target_dir, name, transform):
    table = pq.read_table(source_dir / f"{name}.parquet")
    rows = transform(table.to_pylist())
    random.Random(1).shuffle(rows)
    pq.write_table(
        pa.Table.from_pylist(rows, table.schema),
        target_dir / f"{name}.parquet",
        row_group_size=50,
    )


def write_edge_case_tables(source_dir, target_dir):
    for table_path in source_dir.glob("*.parquet"):
        shutil.copyfile(table_path, target_dir / table_path.name)
    rng = random.Random(7)
    shared_ad = pq.read_table(source_dir / "ads_train.parquet").to_pylist()[-1]

    def inject_edge_cases(ads):
        for index, ad in enumerate(ads[:-1]):
            if index % 3 == 0:
                ad.update(
                    user_id="hot",
                    city="Hot",
                    category_name="hot",
                    description="Один и тот же текст.",
                )
            if index % 4 == 1:
                ad.update(
                    description=EDGE_CASE_TEXTS[index // 4 % len(EDGE_CASE_TEXTS)]
                )
                ad.update(title=rng.choice(EDGE_CASE_TEXTS[:-2]))
            if index % 5 == 2:
                ad.update(
                    {f"param_{k}": rng.choice(EDGE_CASE_PARAMS) for k in (1, 2, 3)}
                )
            if index % 7 == 3:
                ad.update(price=rng.choice([None, 0.0, 0.01, 1e13]))
            if index % 29 == 4:
                ad.update(
                    category_name="priceless",
                    user_id="no prices",
                    price=None,
                    item_seq_number=2**31 - 1,
                )
            if index % 31 == 5:
                ad.update(
                    category_name="free",
                    user_id="gives away",
                    price=0.0,
                    item_seq_number=0,
                )
        ads[-1].update(
            {name: shared_ad[name] for name in ("item_id", "user_id", "price")}
        )
        return [{**ad, "row_no": 3 * ad["row_no"] + 2**40} for ad in ads]

    def inject_dump_edge_cases(ads):
        truncated_fields = dict.fromkeys(
            ["price", "item_seq_number", "activation_date", "user_type"]
        )
        return [
            *inject_edge_cases(ads),
            *({**ads[0], **truncated_fields, "row_no": -k} for k in range(3)),
        ]

    def inject_prediction_edge_cases(rows):
        item_ids = list(
            dict.fromkeys(
                row["item_id"] for row in rows if row["file_name"] == "valid_1"
            )
        )
        edge_case_files = {
            "constant": dict.fromkeys(item_ids, 0.1),
            "blank": dict.fromkeys(item_ids),
            "one `line`.": {item_ids[0]: 0.3},
        }
        return (
            rows
            + rows[:40]
            + [
                {"file_name": name, "item_id": item_id, "deal_probability": probability}
                for name, predictions in edge_case_files.items()
                for item_id, probability in predictions.items()
            ]
        )

    for name, transform in {
        "ads_train": inject_edge_cases,
        "ads_test": inject_edge_cases,
        "ads_train_active": inject_dump_edge_cases,
        "ads_test_active": inject_dump_edge_cases,
        "prediction_files": inject_prediction_edge_cases,
        "image_stats": lambda rows: rows + rows[:20],
    }.items():
        _rewrite_table(source_dir, target_dir, name, transform)
    return str(target_dir)
