"""A quarter that arrives late gives the same spells as a rebuild from all rows."""

import pytest

from landledger.operators.history import collapse_spells, merge_spells
from tests.test_golden import _panel, q

# Made-up histories: state by quarter of 2022 and 2023; None stands for a quarter without a row, "-" for an unknown state.
HISTORIES = {1: "NNYYNN", 2: "YYYYYY", 3: ["N", None, "N", "Y", None, "Y"], 4: ["-", "-", "Y", "-", "-", "N"], None: "NYNYNY",
             5: [None, None, "Y", None, None, None]}


@pytest.mark.parametrize("late", [0, 2, 5])
def test_merging_any_quarter_equals_a_rebuild(spark, late):
    def rows(keep):
        return _panel(spark, [(key, *q(2022 + n // 4, n % 4 + 1), None if state == "-" else state, None)
                              for key, states in HISTORIES.items() for n, state in enumerate(states) if state and keep(n)])

    history, new = rows(lambda n: n != late), rows(lambda n: n == late)
    merged = merge_spells(collapse_spells(history), history, new)
    assert sorted(map(str, merged.collect())) == sorted(map(str, collapse_spells(history.unionByName(new)).collect()))


def test_rows_that_repeat_the_known_state_need_no_history(spark):
    def rows(histories, keep):
        return _panel(spark, [(key, *q(2022 + n // 4, n % 4 + 1), state, f"{n % 3} ELM") for key, states in histories.items()
                              for n, state in enumerate(states) if keep(n)])

    # made-up histories: the late rows of 1 and 2 repeat the state around them, one of 3 does not
    right = {1: "NNNNYY", 2: "YYYYYY", 3: "NNNYNN"}
    history, new = rows(right, lambda n: n not in (1, 3)), rows(right, lambda n: n in (1, 3))
    unread = rows({**right, 1: "YNYNYN", 2: "NYNYNY"}, lambda n: n not in (1, 3))  # tells whether the states of 1 and 2 are read again
    merged = merge_spells(collapse_spells(history), unread, new)
    assert sorted(map(str, merged.collect())) == sorted(map(str, collapse_spells(history.unionByName(new)).collect()))
