"""Machine learning jobs on trip data: duration and fare prediction, demand forecasting and taxi stand placement."""
