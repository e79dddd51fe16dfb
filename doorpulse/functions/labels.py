"""Expressions that map scores and ids to display labels for service teams."""

from __future__ import annotations

from doorpulse.schemas import GARAGE_DOOR, INDUSTRIAL_DOOR, PEDESTRIAN_DOOR

# Probability thresholds for predicting a door failure and assigning risk levels.
FAILURE_THRESHOLD = 0.5
HIGH_FAILURE_RISK_THRESHOLD = 0.70
MEDIUM_FAILURE_RISK_THRESHOLD = 0.30

# Minimum anomaly scores (0 to 100) to rate a flagged door as critical and an unflagged door as medium risk.
CRITICAL_ANOMALY_THRESHOLD = 85
MEDIUM_ANOMALY_THRESHOLD = 60


def predicted_failure(probability: str) -> str:
    """Return 1 if the probability exceeds ``FAILURE_THRESHOLD``, otherwise 0."""
    return f"int({probability} > {FAILURE_THRESHOLD})"


def failure_risk_level(probability: str) -> str:
    """Map a failure probability to a risk level."""
    return (
        f"CASE WHEN {probability} >= {HIGH_FAILURE_RISK_THRESHOLD} THEN 'High Risk'"
        f" WHEN {probability} >= {MEDIUM_FAILURE_RISK_THRESHOLD} THEN 'Medium Risk' ELSE 'Low Risk' END"
    )


def anomaly_risk_level(flag: str, score: str) -> str:
    """Map an anomaly flag and score to a risk level."""
    return (
        f"IF({flag} = 1, IF({score} >= {CRITICAL_ANOMALY_THRESHOLD}, 'Critical', 'High'),"
        f" IF({score} >= {MEDIUM_ANOMALY_THRESHOLD}, 'Medium', 'Normal'))"
    )


def door_type_from_id(door_id: str) -> str:
    """Derive the door type from the id prefix."""
    return (
        f"CASE left({door_id}, 2) WHEN 'G-' THEN '{GARAGE_DOOR}' WHEN 'I-' THEN '{INDUSTRIAL_DOOR}'"
        f" ELSE '{PEDESTRIAN_DOOR}' END"
    )
