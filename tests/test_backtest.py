"""Check the backtest against a reference simulation that processes one order book at a time."""

import random
from itertools import groupby

from tests.builders import MIDNIGHT_MS, make_book_event, table
from tests.compare import assert_same_rows
from tiltbook.analytics.backtest import backtest
from tiltbook.functions.clock import DAY_MS


def reference_backtest(quotes):
    position = target_position = num_trades = 0
    initial_equity = cash = peak_equity = (quotes[0][0] + quotes[0][1]) / 2
    max_drawdown = 0.0
    for count, (bid, ask, imbalance) in enumerate(quotes, start=1):
        trade_qty = (0 if count == len(quotes) else target_position) - position
        cash -= trade_qty * (ask if trade_qty > 0 else bid)
        position = position + trade_qty
        num_trades = num_trades + (trade_qty != 0)
        target_position = (
            1 if imbalance >= 0.5 else -1 if imbalance <= -0.5 else target_position
        )
        equity = cash + position * (bid + ask) / 2
        peak_equity = max(peak_equity, equity)
        max_drawdown = max(max_drawdown, peak_equity - equity)
    return len(quotes), num_trades, initial_equity, equity, max_drawdown


def test_daily_backtest_uses_valid_deduplicated_quotes(spark):
    rng, events, expected = random.Random(1), [], []
    for symbol, seconds in [
        ("X", sorted(rng.sample(range(-5000, 5000), 300))),
        ("ONCE", [0]),
    ]:
        for day, times in groupby(
            [MIDNIGHT_MS + second * 1000 for second in seconds],
            lambda time: time // DAY_MS * DAY_MS,
        ):
            quotes = []
            for time in times:
                bid = rng.randint(90, 110)
                imbalance = rng.choice([-0.75, -0.5, -0.25, 0, 0.25, 0.5])
                quotes.append((bid, bid + rng.randint(1, 3), imbalance))
                sides = f"{bid}:{1 + imbalance}", f"{quotes[-1][1]}:{1 - imbalance}"
                latest_event = make_book_event(len(events), time + 1, 5, *sides, symbol)
                crossed_event = make_book_event(
                    len(events) + 2, time, 9, "200:1", "100:1", symbol
                )
                events += [
                    latest_event,
                    latest_event,
                    crossed_event,
                    make_book_event(len(events) + 3, time, 5, symbol=symbol),
                ]
            expected.append((symbol, day, *reference_backtest(quotes)))
    assert_same_rows(backtest(table(spark, "book_events", events)), expected)
