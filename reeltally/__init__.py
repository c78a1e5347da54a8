"""Quality-checked Bronze, Silver and Gold tables of movie ratings, built with Spark."""

from reeltally.errors import DataQualityError

__all__ = ["DataQualityError"]
__version__ = "0.1.0"
