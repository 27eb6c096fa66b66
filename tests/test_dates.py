"""Calendar helpers: day validation and lookback shifts."""

import pytest

from feedlens.functions.dates import day_range, lookback_start, shift_hour_text, valid_day


@pytest.mark.parametrize(
    "stamp, days, months, start",
    [
        ("20180520", 0, 0, "20180520"),  # identity
        ("20180531", 0, -3, "20180228"),  # clamped to the month's end
        ("20180330", 1, -1, "20180228"),  # days first; months first would give 20180301
        ("2018070512", 0, -3, "2018040512"),  # the hour is kept
    ],
)
def test_shift(stamp, days, months, start):
    assert shift_hour_text(stamp, days, months) == start


def test_lookback_start_uses_first_ten_characters():
    assert lookback_start("20180705120000") == "2018040512"
    assert lookback_start("20180703000000") == "2018040300"


@pytest.mark.parametrize("bad", ["20180231", "2018-07-02", "201807", "", "abcdefgh"])
def test_invalid_day_is_rejected(bad):
    with pytest.raises(ValueError):
        valid_day(bad)


def test_day_range():
    assert day_range("20180630", "20180702") == ["20180630", "20180701", "20180702"]
    with pytest.raises(ValueError):
        day_range("20180702", "20180701")
