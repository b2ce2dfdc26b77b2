"""Passenger manifest analytics and survival prediction on Apache Spark."""
