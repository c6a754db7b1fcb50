"""Models of baseline seller behaviour: forecasting, activity pattern clustering and anomaly scoring."""
