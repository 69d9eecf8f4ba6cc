"""Fault injection helpers for aborting a run at a chosen step."""


class SimulatedCrash(Exception):
    """Raised to simulate a crash in tests."""


def stop(*_arguments, **_options):
    raise SimulatedCrash("the run was stopped")
