"""Brute-force reference implementations for the event bus and status queue pipelines."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from operator import itemgetter

from tests.brute_force import values as v
from tests.brute_force.requests import staff_roster_history
from tests.support.datasets import Dataset

CUTOFF = datetime(2025, 5, 26, tzinfo=v.UTC)
STAGE_SEQUENCE = [
    "procesando",
    "en_preparacion",
    "cocina_completa",
    "empaquetando",
    "pedido_en_camino",
    "entrega_delivery",
    "recibido",
]
ADVANCE_TYPES = [
    "EnPreparacion",
    "CocinaCompleta",
    "Empaquetado",
    "PedidoEnCamino",
    "EntregaDelivery",
    "ConfirmarPedidoCliente",
]
FINAL_STATES = ("recibido", "fallido")


def route(event: dict) -> str:
    if (event["source"], event["event_type"]) == ("pedidos", "CrearPedido"):
        return "start" if event["order_id"] else "no_order_id"
    if (
        event["source"] in ("cocina", "delivery", "cliente")
        and event["event_type"] in ADVANCE_TYPES
    ):
        return "advance" if event["order_id"] else "no_order_id"
    return "unrouted"


def is_late(event: dict) -> bool:
    return event["arrived_at"] - event["ts"] > timedelta(seconds=600)


def get_unique_events(data: Dataset) -> list[dict]:
    return v.deduplicate(data["order_events"], "event_id")


def get_on_time_events(data: Dataset) -> list[dict]:
    return [event for event in get_unique_events(data) if not is_late(event)]


def _coalesce(value: str | None, default: str) -> str:
    return default if value is None else value


def runs(
    events: Iterable[dict], timeout: float = 900, max_retries: int = 3
) -> list[list[dict]]:
    """Replay the events and return one list of state changes per started order."""
    valid_events = [
        event
        for event in events
        if route(event) in ("start", "advance") and event["ts"] < CUTOFF
    ]
    events_by_order = v.group_by_key(
        sorted(valid_events, key=itemgetter("ts", "event_id")), itemgetter("order_id")
    )
    order_runs = [
        _run(group, timedelta(seconds=timeout), max_retries)
        for group in events_by_order.values()
    ]
    return [run for run in order_runs if run]


def _run(events: list[dict], timeout: timedelta, max_retries: int) -> list[dict]:
    changes, retries, store_id = [], 0, None

    def record_change(state: str, ts: datetime, actor: str, cause: str) -> None:
        order_fields = {
            "pedido_id": events[0]["order_id"],
            "seq": len(changes) + 1,
            "local_id": store_id,
        }
        changes.append(
            {
                **order_fields,
                "estado": state,
                "ts": ts,
                "empleado": actor,
                "retry_count": retries,
                "cause": cause,
            }
        )

    for event in events:
        ts, actor = event["ts"], _coalesce(event["empleado_id"], "UNKNOWN")
        if not changes and route(event) == "start":
            store_id = _coalesce(event["local_id"], "UNKNOWN")
            record_change(
                STAGE_SEQUENCE[0],
                ts,
                _coalesce(event["empleado_id"], "SYSTEM"),
                "start",
            )
        if not changes or route(event) == "start":
            continue
        state = changes[-1]["estado"]
        if state in FINAL_STATES or ts - changes[-1]["ts"] > timeout:
            break
        if event["status"] != "RECHAZADO" or state not in (
            "en_preparacion",
            "pedido_en_camino",
        ):
            record_change(
                STAGE_SEQUENCE[STAGE_SEQUENCE.index(state) + 1], ts, actor, "advance"
            )
            continue
        retries += 1
        record_change(
            "procesando" if state == "en_preparacion" else "enviando",
            ts,
            "SYSTEM_RETRY",
            "marker",
        )
        if retries > max_retries:
            record_change("fallido", ts, "SYSTEM", "rejections")
        else:
            record_change(state, ts, actor, "reentry")
    if (
        changes
        and changes[-1]["estado"] not in FINAL_STATES
        and changes[-1]["ts"] + timeout < CUTOFF
    ):
        record_change("fallido", changes[-1]["ts"] + timeout, "SYSTEM", "timeout")
    return changes


def flatten_runs(order_runs: Iterable[list[dict]]) -> list[dict]:
    return [change for run in order_runs for change in run]


def order_lifecycle_replay(data: Dataset) -> list[dict]:
    return flatten_runs(runs(get_unique_events(data)))


def order_lifecycle_stream(data: Dataset) -> list[dict]:
    return flatten_runs(runs(get_on_time_events(data)))


def order_action_audit(data: Dataset) -> Iterator[dict]:
    staff_history = v.group_by_key(
        staff_roster_history(data), itemgetter("local_id", "dni")
    )
    valid_events = [
        e
        for e in get_unique_events(data)
        if route(e) in ("start", "advance") and e["ts"] < CUTOFF
    ]
    applied_by_order = {}
    for event in sorted(valid_events, key=itemgetter("ts", "event_id")):
        ts, applied_events = event["ts"], applied_by_order.setdefault(
            event["order_id"], []
        )
        changes = [
            c
            for c in flatten_runs(runs(applied_events))
            if c["cause"] != "timeout" or c["ts"] < ts
        ]
        state, store_id = (
            (changes[-1]["estado"], changes[-1]["local_id"])
            if changes
            else (None, None)
        )
        if state not in FINAL_STATES and (route(event) == "start") == (state is None):
            applied_events.append(event)
        if route(event) == "start":
            continue
        is_expected_type = (
            dict(zip(STAGE_SEQUENCE, ADVANCE_TYPES)).get(state) == event["event_type"]
        )
        verdict_by_state = {
            None: "not_started",
            **dict.fromkeys(FINAL_STATES, "after_end"),
        }
        needs_staff_check = store_id is not None and event["source"] != "cliente"
        roles = [
            row["role"]
            for row in staff_history.get((store_id, event["empleado_id"]), [])
            if needs_staff_check
            and (row["valid_from"] or ts) <= ts < (row["valid_to"] or CUTOFF)
        ]
        yield {
            "event_id": event["event_id"],
            "pedido_id": event["order_id"],
            "local_id": store_id,
            "found_estado": state,
            "verdict": verdict_by_state.get(
                state, "in_step" if is_expected_type else "wrong_step"
            ),
            "on_staff": bool(roles) if needs_staff_check else None,
            "staff_role": roles[0] if roles else None,
        }


def order_retries(data: Dataset) -> Iterator[dict]:
    for run in runs(get_unique_events(data)):
        if retry_markers := [change for change in run if change["cause"] == "marker"]:
            states = [marker["estado"] for marker in retry_markers]
            yield {
                **v.select_fields(run[0], "pedido_id", "local_id"),
                "kitchen_retries": states.count("procesando"),
                "delivery_retries": states.count("enviando"),
                "first_rejected_at": retry_markers[0]["ts"],
                "last_rejected_at": retry_markers[-1]["ts"],
                "final_estado": run[-1]["estado"],
                "exhausted": run[-1]["cause"] == "rejections",
            }


def order_timeouts(data: Dataset) -> Iterator[dict]:
    events = get_unique_events(data)
    advances_by_order = v.group_by_key(
        (event for event in events if route(event) == "advance"), itemgetter("order_id")
    )
    for *_, previous_change, timeout_change in (
        run for run in runs(events) if run[-1]["cause"] == "timeout"
    ):
        later_advance_times = [
            event["ts"]
            for event in advances_by_order[timeout_change["pedido_id"]]
            if timeout_change["ts"] < event["ts"] < CUTOFF
        ]
        yield {
            **v.select_fields(timeout_change, "pedido_id", "local_id", "retry_count"),
            "waiting_in": previous_change["estado"],
            "entered_at": previous_change["ts"],
            "failed_at": timeout_change["ts"],
            "next_advance_at": min(later_advance_times, default=None),
        }


def late_event_corrections(data: Dataset) -> Iterator[dict]:
    live_runs = {run[0]["pedido_id"]: run for run in runs(get_on_time_events(data))}
    for run in runs(get_unique_events(data)):
        live_run = live_runs.get(run[0]["pedido_id"], [None])
        if live_run != run:
            latest_state_fields = {
                f"{prefix}_{name}": value
                for prefix, changes in {"live": live_run, "replayed": run}.items()
                for name, value in v.select_fields(changes[-1], "estado", "ts").items()
            }
            yield {
                **v.select_fields(run[0], "pedido_id", "local_id"),
                **latest_state_fields,
            }


def fulfilment_report_from_events(data: Dataset) -> Iterator[dict]:
    for store_id, store_runs in v.group_by_key(
        runs(get_unique_events(data)), lambda run: run[0]["local_id"]
    ).items():
        delivered_runs = [run for run in store_runs if run[-1]["estado"] == "recibido"]
        duration_minutes = [
            (run[-1]["ts"] - run[0]["ts"]) // timedelta(minutes=1)
            for run in delivered_runs
        ]
        yield {
            "local_id": store_id,
            "started": len(store_runs),
            "delivered": len(delivered_runs),
            "timed_out": sum(run[-1]["cause"] == "timeout" for run in store_runs),
            "rejected": sum(run[-1]["cause"] == "rejections" for run in store_runs),
            "waiting": sum(run[-1]["estado"] not in FINAL_STATES for run in store_runs),
            "retries": sum(run[-1]["retry_count"] for run in store_runs),
            "tiempo_promedio_minutos": (
                sum(duration_minutes) / len(duration_minutes)
                if duration_minutes
                else None
            ),
            "tiempo_minimo_minutos": min(duration_minutes, default=None),
            "tiempo_maximo_minutos": max(duration_minutes, default=None),
        }


def work_items(changes: Iterable[dict]) -> Iterator[dict]:
    job_by_transition = {
        ("procesando", "start"): ("cocina", "COCINAR"),
        ("procesando", "marker"): ("cocina", "COCINAR_RETRY"),
        ("pedido_en_camino", "advance"): ("delivery", "DELIVERY"),
        ("pedido_en_camino", "reentry"): ("delivery", "DELIVERY"),
        ("enviando", "marker"): ("delivery", "DELIVERY_RETRY"),
    }
    for change in changes:
        if job := job_by_transition.get((change["estado"], change["cause"])):
            output_fields = v.select_fields(
                change, "pedido_id", "seq", "local_id", "ts", "retry_count"
            )
            yield {**output_fields, "queue": job[0], "action": job[1]}


def work_queue_stream(data: Dataset) -> Iterator[dict]:
    return work_items(order_lifecycle_stream(data))


def order_notification_stream(data: Dataset) -> Iterator[dict]:
    for *_, last_change in runs(get_on_time_events(data)):
        notification = v.select_fields(last_change, "pedido_id", "ts")
        if last_change["estado"] == "recibido":
            yield {
                **notification,
                "event_type": "CorreoAgradecimiento",
                "local_id": None,
                "error": None,
            }
        elif last_change["estado"] == "fallido":
            yield {
                **notification,
                "event_type": "PedidoFallido",
                "local_id": last_change["local_id"],
                "error": last_change["cause"],
            }


def maintain_order_tables_stream(data: Dataset) -> Iterator[dict]:
    orders_by_key = v.index_by_key(data["pedidos"], "local_id", "pedido_id")
    for run in runs(get_on_time_events(data)):
        order_status = (
            run[-1]["estado"]
            if (run[0]["local_id"], run[0]["pedido_id"]) in orders_by_key
            else None
        )
        end_times = [
            None if change["cause"] == "marker" else change["ts"] for change in run[1:]
        ]
        end_times.append(run[-1]["ts"] if run[-1]["estado"] in FINAL_STATES else None)
        for change, end_time in zip(run, end_times):
            output_fields = v.select_fields(
                change, "pedido_id", "seq", "estado", "empleado"
            )
            yield {
                **output_fields,
                "hora_inicio": change["ts"],
                "hora_fin": end_time,
                "order_estado": order_status,
            }


def _get_order_costs(data: Dataset) -> dict[tuple, object]:
    return {
        (row["local_id"], row["pedido_id"]): row["costo"] or 0
        for row in data["pedidos"]
    }


def live_store_dashboard_stream(data: Dataset) -> Iterator[dict]:
    costs = _get_order_costs(data)
    for store_id, latest_changes in v.group_by_key(
        (run[-1] for run in runs(get_on_time_events(data))), itemgetter("local_id")
    ).items():
        states = [change["estado"] for change in latest_changes]
        delivered_ids = [
            change["pedido_id"]
            for change in latest_changes
            if change["estado"] == "recibido"
        ]
        yield {
            "local_id": store_id,
            "total_pedidos": len(states),
            "pendientes": states.count("procesando"),
            "en_proceso": sum(state in STAGE_SEQUENCE[1:-1] for state in states),
            "entregados": len(delivered_ids),
            "cancelados": states.count("fallido"),
            "ingresos": sum(
                costs.get((store_id, order_id), 0) for order_id in delivered_ids
            ),
        }


def store_order_windows_stream(data: Dataset) -> Iterator[dict]:
    costs, windowed_rows = _get_order_costs(data), []
    for event in (
        event for event in get_on_time_events(data) if route(event) == "start"
    ):
        store_id = _coalesce(event["local_id"], "UNKNOWN")
        ts = event["ts"]
        latest_window_start = ts.replace(
            minute=ts.minute // 15 * 15, second=0, microsecond=0
        )
        for slide_offset in range(4):
            windowed_rows.append(
                (
                    store_id,
                    latest_window_start - timedelta(minutes=15 * slide_offset),
                    costs.get((store_id, event["order_id"]), 0),
                )
            )
    for (store_id, window_start), group in v.group_by_key(
        windowed_rows, itemgetter(0, 1)
    ).items():
        order_value = sum(row[2] for row in group)
        yield {
            "local_id": store_id,
            "window_start": window_start,
            "starts": len(group),
            "order_value": order_value,
        }


def employee_sessions_stream(data: Dataset) -> Iterator[dict]:
    staff_events = [
        event
        for event in get_on_time_events(data)
        if event["source"] in ("cocina", "delivery") and event["empleado_id"]
    ]
    for employee_id, employee_events in v.group_by_key(
        sorted(staff_events, key=itemgetter("ts")), itemgetter("empleado_id")
    ).items():
        sessions = []
        for event in employee_events:
            if not sessions or event["ts"] - sessions[-1][-1]["ts"] > timedelta(
                minutes=30
            ):
                sessions.append([])
            sessions[-1].append(event)
        for session in sessions:
            yield {
                "empleado_id": employee_id,
                "session_start": session[0]["ts"],
                "session_end": session[-1]["ts"],
                "actions": len(session),
                "rejections": sum(event["status"] == "RECHAZADO" for event in session),
            }


def event_routing(data: Dataset) -> Iterator[dict]:
    for event in get_unique_events(data):
        routing_fields = {
            "route": route(event),
            "status": _coalesce(event["status"], "ACEPTADO"),
            "is_late": is_late(event),
        }
        yield {**v.select_fields(event, "event_id", "ts", "order_id"), **routing_fields}


def _parse_note(body: str) -> tuple[str | None, list[str]]:
    fields = v.parse_json(body, dict) or {}
    if "estado" in fields:
        values = [fields.get("id_pedido"), fields["estado"]]
        return "json", [
            str(value) if type(value) in (str, int) else "" for value in values
        ]
    splits = [body.partition(separator)[::2] for separator in ",|:;"]
    return next(
        (("text", parts) for parts in splits if parts[1].strip()), (None, ["", ""])
    )


def status_feed_ingest(data: Dataset) -> Iterator[dict]:
    for message in v.deduplicate(data["status_messages"], "message_id"):
        body_format, (order_id, state) = _parse_note(message["body"])
        record = {
            "id_pedido": order_id.strip(),
            "estado": state.strip(),
            "created_at": message["sent_at"].replace(microsecond=0),
        }
        outcome = (
            "logged"
            if all(record.values())
            else "blank" if body_format else "unparsable"
        )
        output_fields = record if outcome == "logged" else dict.fromkeys(record)
        yield {
            "message_id": message["message_id"],
            "outcome": outcome,
            "format": body_format,
            **output_fields,
        }
