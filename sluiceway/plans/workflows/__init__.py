"""Analytics over the logs and definitions of scheduled workflows (DAGs). This package does not execute tasks."""
