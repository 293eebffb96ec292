"""Dirty input tables that cover every known edge case in a few thousand rows.

All data is synthetic, including the error pages and the deliberately corrupted files.
"""

import csv
import json
import random

from tests import building
from tractwise.schemas import APPLICATION_COLUMNS, SURVEY_VARIABLES

MARKETS = [
    building.market("10001", "Ashby"),
    building.market("10001", "Ashby", state_fips="14", state_abbr="ZR"),
    building.market(" 10002", "Ashby"),
    building.market("10002", "ashby"),
    building.market(
        "010003", " Côte d'Or/Nord ", msa_name='The "Gold", Coast', state_fips=None
    ),
    building.market("10004", ""),
    building.market("10005", "Nobody Applies"),
    building.market("N/A", "Malformed"),
]
COUNTIES = ["03001", "03003", "14001", "14003"]
TRACTS = [f"{county}{i:06d}" for county in COUNTIES for i in range(15)]
UNSERVED_TRACT = building.tract("03001999999")
OTHER_RACES = [
    "white",
    "Asian",
    "Black or African American",
    "Race Not Available",
    None,
]
OTHER_ETHNICITIES = [None, "Hispanic or Latino", "Joint", "Ethnicity Not Available"]
# Tract centroids cluster around a typical location, the antimeridian and the North Pole.
CENTROIDS = [(40.0, -75.0), (-10.0, 179.99), (89.97, 0.0)]

MALFORMED_NUMBERS = [
    None,
    "",
    " ",
    "Exempt",
    "NaN",
    "Infinity",
    "1e999",
    "250,000",
    "1d",
    "\t7",
    "7\n",
    "٣",
]
FREE_TEXT = [
    None,
    "NA",
    "",
    " NA",
    'said "no", twice',
    "déjà vu",
    "\\",
    '"',
    "a\r\nb",
    "#1",
    "🏠" * 900,
]


def generate_dirty_tables(seed: int = 0) -> dict[str, list[dict]]:
    """Generate the rows of each input table, keyed by table name."""
    rng = random.Random(seed)
    applications = [_random_application(rng) for _ in range(4000)]
    for i, row in enumerate(applications):
        row.update(derived_sex="Male" if i % 9 else None, applicant_age="25-34")
    duplicate_rows = [
        row
        for row in applications
        if (row["activity_year"], row["derived_msa_md"]) == ("2023", "10002")
    ]
    return {
        "applications": applications
        + duplicate_rows
        + [dict.fromkeys(APPLICATION_COLUMNS)] * 13,
        "application_extracts": [_random_landing(rng, i) for i in range(90)],
        "tract_survey": [
            *(_random_tract(rng, tract_id) for tract_id in TRACTS[:-3]),
            UNSERVED_TRACT,
        ],
        "survey_responses": [_random_response(rng, i) for i in range(60)],
        "tract_gazetteer": [
            _random_centroid(rng, tract_id) for tract_id in TRACTS[:5] + TRACTS[7:]
        ],
        "market_lookup": MARKETS,
        "target_states": building.STATES,
        "tract_crosswalk": [_random_crosswalk_row(rng, i) for i in range(130)],
    }


def _usual_or_edge_case(
    rng: random.Random, usual_value, edge_cases: list, share: float = 0.08
):
    return rng.choice(edge_cases) if rng.random() < share else usual_value


def _random_application(rng: random.Random) -> dict:
    tract_index = _usual_or_edge_case(rng, rng.randrange(len(TRACTS)), [0], share=1 / 3)
    tract_id = TRACTS[tract_index]
    msa_md = str(10001 + tract_index // 15)
    action = rng.choices("1346", [10, 2 + tract_index % 5, 1, 1])[0]
    denial_reasons = [None, "1", "2", "3", "4", "4", "5", "9", "10", "04", "4 "]

    def random_amount(low: int, high: int, unit: float = 1) -> str:
        return _usual_or_edge_case(
            rng,
            str(rng.randint(low, high) * unit),
            [*MALFORMED_NUMBERS, "0", "-5", " 9.5E6 ", ".5"],
        )

    return building.make_application(
        activity_year=_usual_or_edge_case(
            rng, rng.choice(["2022", "2023"]), [None, "FY23", "2022 ", "2020", ""]
        ),
        lei=_usual_or_edge_case(
            rng,
            f"LENDER-{int(rng.paretovariate(0.6)) % 25}",
            [None, "", "lender-1", "É"],
        ),
        derived_msa_md=_usual_or_edge_case(
            rng, msa_md, [None, "N/A", "99999", f"+{msa_md}", "10002", "9" * 20]
        ),
        state_code=_usual_or_edge_case(rng, tract_id[:2], [None]),
        county_code=_usual_or_edge_case(rng, tract_id[:5], [None]),
        census_tract=_usual_or_edge_case(
            rng,
            tract_id,
            [None, "", "na", tract_id.lstrip("0"), f"{tract_id} ", f"{tract_id}0"],
        ),
        derived_race=rng.choice(["White"] * 6 + OTHER_RACES),
        derived_ethnicity=_usual_or_edge_case(
            rng, "Not Hispanic or Latino", OTHER_ETHNICITIES, 0.2
        ),
        action_taken=_usual_or_edge_case(
            rng, action, [None, "03", "3.0", " 1", "pending"]
        ),
        loan_type=_usual_or_edge_case(rng, rng.choice("12"), [None]),
        loan_purpose=_usual_or_edge_case(rng, "1", [None, "01", "31"]),
        loan_amount=random_amount(10, 60, 5000),
        loan_to_value_ratio=random_amount(120, 220, 0.5),
        interest_rate=random_amount(20, 60, 0.125),
        rate_spread=random_amount(-2, 8, 0.25),
        total_loan_costs=random_amount(10, 90, 100),
        property_value=random_amount(20, 90, 5000),
        income=random_amount(60, 300, 0.5),
        debt_to_income_ratio=rng.choice([None, "<20%", "36", ">60%", "Exempt"]),
        **{f"denial_reason_{i}": rng.choice(denial_reasons) for i in range(1, 5)},
        denial_reason_other=_usual_or_edge_case(rng, None, FREE_TEXT),
    )


def _random_landing(rng: random.Random, extract_id: int) -> dict:
    year = rng.choice([2022, 2023, 2023, 2021])
    market = rng.choice(["10001", "10002", "+10001", "N/A"])
    newline_replacements = str.maketrans({"\n": " ", "\r": ""})
    records = [
        {
            name: value and value.translate(newline_replacements)
            for name, value in _random_application(rng).items()
        }
        for _ in range(rng.choice([0, 40, 80]))
    ]
    columns = rng.sample(APPLICATION_COLUMNS[1:], rng.choice([27, 29])) + [
        "activity_year"
    ]
    columns += rng.choice([[], ["lien_status"], ["lei"], ["LEI", "file_name"]])
    dialect = {
        "lineterminator": rng.choice(["\n", "\r\n"]),
        "quoting": rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
    }
    duplicate_records = [
        building.make_denied_application(lien_status="1")
    ] * rng.randrange(4)
    body = building.make_csv_body(records + duplicate_records, columns, **dialect)
    body = body.replace("derived_msa_md", " derived_msa-md  ")
    corrupt_bodies = [
        None,
        "",
        "<html>\nactivity_year is not valid\n</html>",
        "no such activity_year\ntry again\n",
        body.upper(),
        body[:-40],
        body + "\n\r\n \n" + "," * 40 + "\n",
        body + '"never closed' + "," * (len(columns) - 1) + "\n",
    ]
    file_name = f"file {rng.randrange(35)}.csv"
    minute = rng.randrange(12) * 30
    body = _usual_or_edge_case(rng, body, corrupt_bodies, share=0.45)
    return building.make_landing(
        extract_id, body, file_name, minute, request_year=year, request_market=market
    )


def _random_tract(rng: random.Random, tract_id: str) -> dict:
    row = building.tract(
        tract_id,
        state_abbr={"03": "QV", "14": "ZR"}[tract_id[:2]],
        name=_usual_or_edge_case(rng, f"Tract {tract_id}", FREE_TEXT, share=0.3),
        b19013_001e=rng.randrange(2, 14) * 10000,
        b25077_001e=rng.randrange(2, 9) * 50000,
        b02001_002e=rng.randrange(11) * 100,
    )
    return row | {
        code: _usual_or_edge_case(rng, row[code], [None, 0, -666666666])
        for code in SURVEY_VARIABLES
    }


def _random_response(rng: random.Random, response_id: int) -> dict:
    tracts = [
        _random_tract(random.Random(rng.randrange(3)), tract_id)
        for tract_id in rng.choices(TRACTS, k=12)
    ]
    header = rng.sample(building.RESPONSE_HEADER, 12) + rng.choice(
        [[], ["GEO_ID"], ["NAME"]]
    )
    rows = json.loads(building.make_json_body(tracts, header))
    rows[1:] = [
        _usual_or_edge_case(
            rng, row, [[], row[:-1], row + ["x"], ["", "n/a", *row[2:]]], 0.2
        )
        for row in rows[1:]
    ]
    body = json.dumps(rows)
    corrupt_bodies = [
        None,
        "",
        "[]",
        "[[]]",
        "{}",
        "null",
        "<html>",
        body[:-9],
        body + "x",
        body[:-1] + ", null]",
    ]
    return building.make_response(
        response_id,
        _usual_or_edge_case(rng, body, corrupt_bodies, share=0.35),
        f"page {rng.randrange(20)}.json",
        rng.randrange(6) * 60,
        request_state=rng.choice(["03", "14", "14", "58"]),
        http_status=_usual_or_edge_case(rng, 200, [399, 400, 503], share=0.2),
    )


def _random_centroid(rng: random.Random, tract_id: str) -> dict:
    lat, lon = CENTROIDS[TRACTS.index(tract_id) // 20]
    if rng.random() > 0.2:
        lat += rng.uniform(-0.03, 0.03)
        lon += rng.uniform(-1, 1) * (180 if lat > 89 else 0.03)
    return {
        "geoid": tract_id,
        "aland": _usual_or_edge_case(rng, rng.randrange(1, 50) * 100000, [None, 0]),
        "intptlat": _usual_or_edge_case(rng, f"{lat:+.7f}", [None, " ", "91", "n/a"]),
        "intptlong": f"{(lon + 180) % 360 - 180:.7f}   ",
    }


def _random_crosswalk_row(rng: random.Random, link_id: int) -> dict:
    edge_case_shares = [None, 0, -1, 35, float("nan"), float("inf")]
    return {
        "link_id": link_id,
        "old_tract": rng.choice(TRACTS),
        "new_tract": _usual_or_edge_case(
            rng, rng.choice(TRACTS), [None, "03001777777"], share=0.2
        ),
        "housing_share": _usual_or_edge_case(
            rng, round(rng.random(), 4), edge_case_shares, share=0.3
        ),
    }
