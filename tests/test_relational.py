import random
from datetime import datetime, timedelta

from citypulse.operators.relational import attach_latest


def test_latest_state_equals_a_search_of_all_states(spark):
    rng = random.Random(3)

    def moment():
        return datetime(2024, 1, 1) + timedelta(hours=rng.randint(0, 120))

    states = {(k, moment()): i for i in range(40) for k in "ab"}
    events = [(i, rng.choice(["a", "b", "c"]), moment()) for i in range(300)]
    got = attach_latest(spark.createDataFrame(events, "id int, name string, at timestamp"),
                        spark.createDataFrame([(*k, v) for k, v in states.items()], "name string, at timestamp, state int"),
                        "name", "at", "state").collect()
    want = {i: max(((t, v) for (k, t), v in states.items() if k == name and t <= at), default=(None, None))[1]
            for i, name, at in events}
    assert {r["id"]: r["state"] for r in got} == want and len(got) == len(events)
    assert None in want.values() and len(set(want.values())) > 10
