"""payscreen: card-payment fraud analytics as Spark jobs (batch and streaming)."""
