"""Edge-case rows missing from the sample tables. All of them, including the corrupted ones, are synthetic test data."""

from menagerie import datasets
from tests import tiny_api
from tests.support import at

EDGE_CASE_NAMES = [
    None,
    "",
    " ",
    "NA",
    "null",
    "a",
    "A",
    "a ",
    "é",
    "é",
    "ｚ",
    "🙂",
    'say "hi", \\ok',
    "two\nlines",
    "x" * 500,
]
EDGE_CASE_POWERS = [
    None,
    "",
    " 45 ",
    "045",
    "+45",
    "44.5",
    "-44.5",
    "0.49999999999999999999",
    "45\n",
    "\t45",
    "4e1",
    ".5",
    "٤٥",
]
EDGE_CASE_POWERS += ["999999999999999.5", "1000000000000000"]


def add_edge_case_rows(data):
    _add_changes(data)
    _add_uploads(data)
    _add_runs(data)
    _add_checks(data)


def _add_changes(data):
    for loaded_at in (at(), at(minutes=5, microseconds=-1), at(minutes=5), at(days=3)):
        for dataset in datasets.ENTITY_DATASETS:
            data.stage(dataset, [(name, None) for name in EDGE_CASE_NAMES], loaded_at)
        pairs = list(zip(EDGE_CASE_NAMES, EDGE_CASE_NAMES[loaded_at.minute :])) * 2
        data.stage(datasets.CREATURES_TYPES, pairs, loaded_at)
        data.stage(datasets.CREATURES_MOVES, pairs, loaded_at)
        data.stage(
            datasets.CREATURES_STATS,
            zip(
                EDGE_CASE_POWERS[loaded_at.minute :],
                ["vigor", None, ""] * 5,
                EDGE_CASE_NAMES,
            ),
            loaded_at,
        )
        data.stage(
            datasets.CREATURES_SPECIES,
            zip(EDGE_CASE_NAMES[loaded_at.minute :], [None, -1, -2, -3, 2**62] * 3),
            loaded_at,
        )
    data.stage(
        datasets.CREATURES_STATS,
        [(power, "might", "a") for power in EDGE_CASE_POWERS],
        at(),
        changed=at(days=5),
    )
    generations = zip(
        ["generation-i", "generation-ii", None, "generation-x", "generation-i"],
        [-1, -1, -2, -3, None],
    )
    data.stage(
        datasets.GENERATIONS_SPECIES,
        [("", "\r\n", *pair) for pair in generations],
        filename="no-slash",
    )
    data.stage(
        datasets.GENERATIONS_SPECIES,
        [
            (None, None, None, None),
            *((name, name, name, 0) for name in EDGE_CASE_NAMES),
        ],
    )
    data.stage(
        datasets.CREATURES_TYPES,
        [(None, None), ("a", "a"), ("never", "there")] * 3,
        action="DELETE",
    )
    data.stage(datasets.CREATURES_TYPES, [("lower", "case")], action="insert")
    unknown_dataset_row = dict(
        dataset="items",
        name="a",
        filename="home/items.csv",
        editor="loader",
        change_action="INSERT",
    )
    data.add(
        "stg_resources", [dict(unknown_dataset_row, modify_date=at(), changed_at=at())]
    )


def _add_uploads(data):
    contents = [
        None,
        "",
        "\n",
        "creature,type\r",
        "\nblank,header\n",
        "creature,type\r\na,fire\r\n\r\n  \r\n\t\r\nlone\rreturn,fire\r\r\nlast,line\r",
        'type,slot,creature,creature,\nfire,1,"a, ""the first""",b,x\n"",-2.5,\n,,,,,,\nNA,+3,null\nNA,+3,null',
        "﻿creature,type\n#a,\x00\n , \n",
    ]
    for minutes, content in zip([0, 5, 10, 16, 16, 30, 36, 33], contents):
        data.upload("creatures_types.csv", content, at(minutes=minutes))
        data.upload("creatures_moves.csv", content, at(minutes=minutes))
    for specie_id in ["7", " 007 ", "6.5", "", " ", "seven", "7\t", "1234567890123456"]:
        data.upload(
            "creatures_species.csv",
            f"creature,specie_id\nb,8\na,{specie_id}\n",
            catalog="ids",
        )
        data.upload(
            "generations_species.csv",
            f"h\ns,u,generation-i,{specie_id}\nshort\n",
            catalog="ids",
        )
    data.upload(
        "creatures_stats.csv",
        "h\n" + "\n".join(f"{power or ''},vigor,a" for power in EDGE_CASE_POWERS),
    )
    for content in (None, ""):
        data.upload("creatures_stats.csv", content, catalog="../ü /" + "x" * 300)
    for path in [
        "",
        ".csv",
        "..",
        "../types.csv",
        "/types.csv",
        "old",
        "old/types.csv",
        "types.csv/",
        "_x.csv",
    ]:
        data.upload(path, "name,url\né,u\n", catalog="..")
    data.upload("ü" * 300 + ".csv", "n\n1234567890123456789\n")


def _add_runs(data):
    base_url = "https://odd.example/api/"
    data.run(-1, base_url, tiny_api.build_documents(base_url))
    data.run(-2, "https://silent.example/api/", {})
    data.answer(
        -3, [("no-run-and-no-slash", 1, {"learned_by_creature": [{"name": "a"}]})]
    )

    pages = tiny_api.build_documents(base_url)
    pages[base_url + "type?offset=0&limit=5"]["results"] += [
        None,
        {},
        {"name": "again", "url": base_url + "type/fire/"},
    ]
    pages[base_url + "type/fire/"]["creature"] += [
        None,
        {},
        7,
        "text",
        [],
        {"creature": 1},
    ]
    pages[base_url + "type/water/"]["creature"] += [
        {"creature": {"name": name}} for name in EDGE_CASE_NAMES
    ]
    pages[base_url + "type/grass/"]["creature"] = {
        "creature": {"name": "not in an array"}
    }
    pages[base_url + "move"]["count"] = "5"
    pages[base_url + "move/hex/"]["learned_by_creature"] += [None, {}, 7, {"name": ""}]
    pages[base_url + "creature/a/"]["stats"] += [
        {"base_stat": power} for power in [*EDGE_CASE_POWERS, 45.5, -3, True]
    ]
    pages[base_url + "creature/b/"]["deep"] = [
        {"a": {"b": {"c": {"d": {"url": base_url + "type/fire/"}}}, "e": {}, "f": [1]}}
    ]
    pages[base_url + "creature/c/"][
        "notes"
    ] = 'not a link: "url": "nowhere", "base_stat": 1'
    pages[base_url + "creature/d/"] = (
        '{"st\\u0061ts": [], "\\u0075rl": "a\\/b", "inner": {"url": 5}, "x\\"url": "no"}'
    )
    pages[base_url + "generation/generation-i/"]["creature_species"] += [
        {"url": url}
        for url in (
            base_url + "creature-species/3/",
            base_url + "creature-species/5",
            "no-slash",
            None,
        )
    ]
    pages[base_url + "creature-species/5"] = pages["no-slash"] = {
        "varieties": [{"creature": {"name": "e"}}]
    }
    data.run(-4, base_url, pages, at(hours=1))

    pages = tiny_api.build_documents(base_url)
    listing_url = base_url + "type?offset=0&limit=5"
    creature_url = base_url + "creature/a/"
    move_url = base_url + "move/hex/"
    attempts = [
        (listing_url, 1, "<html>"),
        (listing_url, 2, '{"count": 5} and more'),
        (listing_url, 3, pages.pop(listing_url)),
    ]
    attempts += [
        (creature_url, 0, {}),
        (creature_url, 1, None),
        (creature_url, 2, "[{}]"),
        (creature_url, 4, pages.pop(creature_url)),
    ]
    attempts += [
        (move_url, 1, {"detail": "busy"}),
        (move_url, 1, pages.pop(move_url)),
        ("only-a-fourth-try", 4, {}),
    ]
    data.answer(-5, attempts, at(hours=1, seconds=9.5))
    data.answer(-5, [("one-second-later", 1, "null")], at(hours=1, seconds=10.5))
    data.answer(-5, [("within-the-second", 1, "")], at(hours=1, seconds=10.499999))
    data.run(-5, base_url, pages, at(hours=1))


def _add_checks(data):
    counts = [
        "8",
        '"8"',
        "8.0",
        "8e0",
        "null",
        "[8]",
        str(2**63),
        str(2**63 - 1),
        "-1",
        "8",
    ]
    for day, count in enumerate(counts):
        data.check(
            "counts", at(days=day), f'{{"results": [], "count": {count}}}', copies=2
        )
    for day, body in enumerate(
        [None, '{"count": 8', '[{"count": 8}]', '{"a": {"count": 8}}', "{'count': 8}"]
    ):
        data.check("never answers", at(days=2 * day, microseconds=-1), body)
    for count in (1, 2, 1):
        data.check("same instant", at(), f'{{"count": {count}}}')
