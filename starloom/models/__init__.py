"""Jobs that train models on the registration history and evaluate them on held-out data."""

from starloom.models.anomalies import faulty_deliveries, load_anomaly_detection
from starloom.models.forecasts import course_demand_forecast, semester_grade_forecast
from starloom.models.recommendations import course_recommendations
from starloom.models.risks import cancellation_risk, drop_risk
from starloom.models.segments import student_segments
from starloom.models.staff import lecturer_advisor_linkage

__all__ = [
    "cancellation_risk",
    "drop_risk",
    "semester_grade_forecast",
    "course_demand_forecast",
    "course_recommendations",
    "student_segments",
    "lecturer_advisor_linkage",
    "load_anomaly_detection",
    "faulty_deliveries",
]
