"""The batch pipeline: from sources to Bronze, Silver and Gold."""
