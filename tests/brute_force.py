"""Reference implementation of the graph network that evaluates its formulas one account at a time."""

from __future__ import annotations

import math
import re
from collections import defaultdict
from typing import NamedTuple

import numpy as np


class Event(NamedTuple):
    day: int
    clock: tuple[int, ...]
    txn_id: int
    payer: str
    payee: str
    t: int
    values: list[float]


def valid_events(transfers) -> list[Event]:
    """Return the valid transfers as events in chronological order."""
    events = []
    for (
        txn_id,
        payer,
        payee,
        day,
        time,
        amount,
        currency,
        self_transfer_flag,
        _,
    ) in transfers:
        if None in (payer, payee, day, time, amount) or not re.fullmatch(
            r"\d\d?:\d\d?:\d\d?", time, re.ASCII
        ):
            continue
        hour, minute, second = time_parts = tuple(map(int, time.split(":")))
        if hour < 24 and minute < 60 and second < 60 and 0 <= amount < math.inf:
            features = [
                math.log1p(amount),
                not 6 <= hour < 23,
                day % 7,
                int(f"{amount:f}"[0]),
                self_transfer_flag == "Y",
                currency != "TWD",
            ]
            events.append(
                Event(
                    day,
                    time_parts,
                    txn_id,
                    payer,
                    payee,
                    day * 10000 + hour * 100 + minute,
                    features,
                )
            )
    return sorted(events)


def group_by_week(events: list[Event]) -> list[list[Event]]:
    return [
        [e for e in events if e.day // 7 == week]
        for week in sorted({e.day // 7 for e in events})
    ]


class Network:
    def __init__(self, weights, settings, start=None):
        self.weights, self.settings = weights, settings
        self.memory = defaultdict(
            lambda: np.zeros(settings.memory_dim),
            {acct: np.array(vector) for acct, vector in (start or {}).items()},
        )
        self.last_update = defaultdict(int)
        self.n_updates = defaultdict(int)
        self.interactions = defaultdict(list)

    def layer(self, name, x):
        matrix, bias = self.weights[name]
        return matrix @ np.asarray(x, float) + bias

    def updated(self, message):
        h, neighbor_memory, features, time_delta = message
        m = np.concatenate(
            [h, neighbor_memory, features, np.cos(self.layer("time_enc", [time_delta]))]
        )
        r, z = (
            1
            / (1 + np.exp(-self.layer(f"msg_{gate}", m) - self.layer(f"mem_{gate}", h)))
            for gate in "rz"
        )
        return (1 - z) * np.tanh(
            self.layer("msg_n", m) + r * self.layer("mem_n", h)
        ) + z * h

    def record(self, batch: list[Event]) -> dict:
        """Apply a batch of events and return the latest message for each account in it."""
        messages = {}
        for event in sorted(batch):
            for acct, neighbor in (
                (event.payer, event.payee),
                (event.payee, event.payer),
            ):
                time_delta = event.t - self.last_update[acct]
                messages[acct] = (
                    self.memory[acct],
                    self.memory[neighbor],
                    event.values,
                    time_delta,
                ), event.t
                self.interactions[acct].append((neighbor, event))
        for acct, (message, t) in messages.items():
            self.memory[acct] = self.updated(message)
            self.last_update[acct] = t
            self.n_updates[acct] += 1
        return {acct: message for acct, (message, _) in messages.items()}

    def recent(self, acct):
        return self.interactions[acct][-self.settings.neighbors :]

    def attended(self, acct):
        embedding = self.layer("att_self", self.memory[acct])
        query = self.layer("att_query", self.memory[acct])
        keys, values = [], []
        for neighbor, event in self.recent(acct):
            edge = self.layer(
                "att_edge",
                [
                    *np.cos(
                        self.layer("time_enc", [self.last_update[neighbor] - event.t])
                    ),
                    *event.values,
                ],
            )
            keys.append(self.layer("att_key", self.memory[neighbor]) + edge)
            values.append(self.layer("att_value", self.memory[neighbor]) + edge)
        for head in (
            np.split(np.arange(len(query)), self.settings.heads) if keys else []
        ):
            exp_scores = np.exp(
                [query[head] @ key[head] / math.sqrt(len(head)) for key in keys]
            )
            embedding[head] += exp_scores / exp_scores.sum() @ np.array(values)[:, head]
        return embedding

    def link_logit(self, payer, payee) -> float:
        hidden = self.layer("link_src", self.attended(payer)) + self.layer(
            "link_dst", self.attended(payee)
        )
        return self.layer("link_out", np.maximum(hidden, 0))[0]

    def state_rows(self) -> list[tuple]:
        return [
            (acct, memory, self.last_update[acct], self.n_updates[acct])
            for acct, memory in self.memory.items()
        ]
