"""Web-session analytics over load-balancer access logs, built on PySpark."""

__version__ = "0.1.0"
