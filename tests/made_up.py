"""Small input tables for tests. All passengers and malformed lines are synthetic."""

import random
from datetime import datetime, timedelta, timezone

START_TIME = datetime(2031, 3, 1, tzinfo=timezone.utc)

TRAIN_HEADER = (
    "PassengerId,Survived,Pclass,Name,Sex,Age,SibSp,Parch,Ticket,Fare,Cabin,Embarked"
)
TEST_HEADER = TRAIN_HEADER.replace("Survived,", "")

# Boundary and dirty values for each column. Repeated values are sampled more often.
EDGE_CASE_ATTRIBUTES = {
    "pclass": [1, 1, 2, 3, 3, 3, None],
    "full_name": [
        "Ash, Mr. Bo",
        "Elm, Mrs. Al (Di Fir)",
        "Oak, Mlle. Ev",
        "Yew, Ms. Jo",
        "Fig, Mme. Lu",
        "Bay, the Countess. of (Mo)",
        "Box, Dr. Rev. Ty",
        "Gum, mr. Ed",
        'Ivy, Prof. "Q" \\ Z',
        "Rue,\u00a0Mr. Ny",
        "Åsp, Señor. Ü",
        "No title",
        "Mr. First",
        "",
        None,
    ],
    "sex": ["male", "male", "male", "female", "female", "Male", "male ", "", None],
    "age": [
        None,
        None,
        None,
        -1.0,
        0.0,
        0.5,
        10.0,
        12.0,
        12.5,
        17.0,
        18.0,
        19.0,
        19.5,
        20.0,
        35.0,
        60.0,
        60.5,
        104.0,
        999.0,
    ],
    "sibsp": [0, 0, 0, 1, 8, None],
    "parch": [0, 0, 0, 1, 1, 2, None],
    "ticket": ["BLOCK 1"] * 8
    + ["block 1", "BLOCK 1 ", " ", "", None, *map(str, range(11))],
    "fare": [
        None,
        None,
        -3.0,
        0.0,
        7.91,
        7.9101,
        14.454,
        14.4542,
        31.0,
        31.01,
        52.5,
        1e6,
    ],
    "cabin": [None, None, None, "", "B7", " B7", "h", "C1 D2", "É4", "\U0001d400 9"],
    "embarked": ["S", "S", "C", "Q", "s", " ", "", None],
}

EDGE_CASE_TRAIN_LINES = [
    '1,0,3,"Ash, Mr. Bo",male,22,1,0,A/5 1,7.25,,S',
    '1,0,3,"Ash, Mr. Bo",male,22,1,0,A/5 1,7.25,,S',
    '2,1,1,"Elm, Mrs. Al (""Di"")",female,38.5,1,0,"PC, 2",7.1e1,C85,C',
    '9223372036854775807,+1,-2,"back\\slash\\", Male ,.5,0,0,"",5.,"""", ',
    '3,1,2,Åsp \u00a0Ü,"female","4","0","1",NULL,-0.0,\\N,null',
    "4,,,,,,,,,,,",
    "",
    "   ",
    "\t",
    "5,1,3",
    "6,1,3,N,male,1,0,0,T,1,C,S,",
    "7,1,3,N,male,1,0,0,T,1,C,S,surplus,fields",
    ",1,3,N,male,1,0,0,T,1,C,S",
    '"",1,3rd,N,male,1,0,0,T,1,C,S',
    "9223372036854775808,1,3,N,male,1,0,0,T,1,C,S",
    "8,1.0,3,N,male,n/a,0,0,T,1,C,S",
    "9,1,2147483648,N,male,1,0,0,T,1,C,S",
    "10,1,3,N,male,NaN,0,0,T,Infinity,C,S",
    "11,1,3,N,male,1, 0,0 ,T,1,C,S",
    "12,1,3,N,male,1,0,٣,T,1,C,S",
    "13,1,3,N,male,1,0,0,T,1e999,C,S",
    "14,1,3,N,male,1d,0,0,T,0x10,C,S",
    '17,1,3,N\uffffM,male,1,0,0,"T""\x00U",1,C,S',
    '18,1,3,a""b,ma"le,1,0,0,"T"1,1,"C" ,"',
    '19,0,3,"Ash Mr. Bo,male,22,1,0,T,7.25,,S',
    "#15,1,3,N,male,1,0,0,T,1,C,S",
    f'16,1,3,"{"Long, " * 3000}",male,1,0,0,T,1,C,S',
    TRAIN_HEADER,
]

EDGE_CASE_TEST_LINES = [
    '21,3,"Oak, Miss. Ev",female,4,0,2,330,16.7,G6,Q',
    '3000000000,1,"Yew, Mr. Jo",male,,0,0,331,26,,S',
    "22,1,3,N,male,1,0,0,T,1,C,S",
    "23,3,N,male,1,1.0,x,332,1,C,S",
    " ",
]


def odd_tables() -> dict[str, list[dict]]:
    """Generate all input tables with nulls, duplicates, ties, hot keys and late-arriving rows."""
    rng = random.Random(1)

    def random_attributes() -> dict:
        return {
            name: rng.choice(values) for name, values in EDGE_CASE_ATTRIBUTES.items()
        }

    def random_timestamp() -> datetime:
        return START_TIME + timedelta(
            hours=12 * rng.randrange(5), microseconds=-rng.randrange(2)
        )

    train = [
        {
            "passenger_id": 2**40 + i,
            "survived": rng.choice([0, 0, 1, 1, None]),
            **random_attributes(),
        }
        for i in range(240)
    ]
    train[0].update(age=17.0, sex="female", pclass=1, parch=1)
    train[1].update(age=20.0, sex="male", pclass=3, sibsp=0, parch=0)
    train[2].update(
        pclass=4, sex="male", survived=None, age=None, fare=None, ticket="NO FARE"
    )
    test = [{"passenger_id": i, **random_attributes()} for i in range(90)]
    test[0].update(
        sex="unseen", age=None, embarked="X", cabin="Z1", full_name="New, Baron. Xe"
    )
    test[1].update(pclass=4, sex="male", age=None, fare=None, ticket="NO FARE")
    test[2].update(fare=None, ticket="UNSEEN")
    updates = [
        {
            "update_id": i,
            "passenger_id": rng.choice(
                [7, *(rng.randrange(60, 120) for _ in range(2))]
            ),
            "changed_at": random_timestamp(),
            **random_attributes(),
        }
        for i in range(120)
    ]
    history = [
        {
            "score_id": i,
            "model_name": rng.choice(["busy", "busy", "model v2/β", "007"]),
            "passenger_id": rng.choice([5, rng.randrange(-3, 120), 2**40 + i]),
            "scored_at": random_timestamp(),
            "pclass": rng.choice(EDGE_CASE_ATTRIBUTES["pclass"]),
            "sex": rng.choice(EDGE_CASE_ATTRIBUTES["sex"]),
            "survived": rng.choice([0, 0, 1, 1, None, 2]),
            "probability": rng.choice(
                [None, 0.0, 0.07, 0.29, 0.3, 0.57, 1.0, rng.random()]
            ),
            "prediction": rng.choice([0.0, 0.0, 1.0, 1.0, None, 0.5]),
        }
        for i in range(300)
    ]
    history[0].update(
        model_name="only survivors", survived=1, probability=0.2, prediction=0.0
    )
    history[1].update(
        model_name="no predictions", survived=0, probability=0.5, prediction=None
    )
    history[2].update(
        model_name="no outcomes", survived=None, probability=0.5, prediction=1.0
    )
    history[3].update(
        model_name="no scores", survived=0, probability=None, prediction=1.0
    )
    cohort_filters = [
        {
            "cohort_id": i,
            "ages": rng.choice(
                [None, None, [], [None], [19.0, 20.0, 19.0], [-0.0, None, 17.0]]
            ),
            **{
                name: rng.choice([None, rng.choice(EDGE_CASE_ATTRIBUTES[name])])
                for name in ("sex", "pclass", "sibsp", "parch")
            },
        }
        for i in range(40)
    ]
    files = {
        ("train", "odd.csv"): [TRAIN_HEADER, *EDGE_CASE_TRAIN_LINES],
        ("train", "_clean part=1.csv"): [TRAIN_HEADER, *EDGE_CASE_TRAIN_LINES[:3]],
        ("train", "header only.csv"): [TRAIN_HEADER],
        ("test", "odd test.csv"): [TEST_HEADER, *EDGE_CASE_TEST_LINES],
        ("test", "clean.csv.gz"): [TEST_HEADER, *EDGE_CASE_TEST_LINES[:2]],
    }
    return {
        "passengers_train": train + train[:10] + train[20:21] * 100,
        "passengers_test": test,
        "manifest_lines": manifest_lines(files),
        "passenger_updates": updates + updates[:10] + updates[20:21] * 50,
        "scored_history": history + history[:10] + history[20:21] * 100,
        "cohort_filters": [*cohort_filters, {"cohort_id": 40}],
    }


def manifest_lines(files: dict[tuple[str, str], list[str]]) -> list[dict]:
    """Build ``manifest_lines`` rows from lines keyed by dataset and file name."""
    lines = [
        {
            "dataset": dataset,
            "file_name": file_name,
            "line_no": line_no,
            "line_text": text,
        }
        for (dataset, file_name), file_lines in files.items()
        for line_no, text in enumerate(file_lines, start=1)
    ]
    return [
        {"line_id": line_id, **line} for line_id, line in enumerate(reversed(lines))
    ]


def is_likely_survivor(passenger: dict) -> bool:
    """Apply the ground-truth rule used to label ``learnable_tables``."""
    return passenger["sex"] == "female" and passenger["pclass"] != 3


def learnable_tables() -> dict[str, list[dict]]:
    """Generate manifests labelled by ``is_likely_survivor``, with 5% noise and a few edge cases."""
    rng = random.Random(2)

    def random_attributes() -> dict:
        sex = rng.choice(["male", "female"])
        attributes = {
            "pclass": rng.randint(1, 3),
            "full_name": f"Ash, {'Mr' if sex == 'male' else 'Mrs'}. Bo",
            "sex": sex,
            "age": float(rng.randint(1, 80)),
            "sibsp": rng.randint(0, 2),
            "parch": rng.randint(0, 1),
            "ticket": str(rng.randrange(500)),
            "fare": round(rng.uniform(5, 90), 2),
            "cabin": rng.choice([None, "A1", "B2"]),
            "embarked": rng.choice("SCQ"),
        }
        edge_case_columns = [name for name in attributes if rng.random() < 0.06]
        return attributes | {
            name: rng.choice(EDGE_CASE_ATTRIBUTES[name]) for name in edge_case_columns
        }

    train = [{"passenger_id": i, **random_attributes()} for i in range(1200)]
    for passenger in train[20:]:
        passenger["survived"] = int(
            is_likely_survivor(passenger) != (rng.random() < 0.05)
        )
    test = [{"passenger_id": 2**40 - i, **random_attributes()} for i in range(300)]
    test[0].update(pclass=None)
    test[1].update(sex="unseen", age=None)
    test[2].update(
        pclass=1, sex=None, age=30.0, sibsp=0, parch=0, embarked="X", cabin="Z1"
    )
    updates = [
        {
            **passenger,
            "update_id": i,
            "passenger_id": i if i < 3 else rng.randrange(3, 100),
            "changed_at": START_TIME + timedelta(days=rng.randrange(3)),
        }
        for i, passenger in enumerate(test)
    ]
    return {
        "passengers_train": train + train[15:40],
        "passengers_test": test,
        "passenger_updates": updates + updates[:21],
    }
