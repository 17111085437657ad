"""Structured Streaming jobs that update warehouse tables as feed files arrive.

Each job takes a streaming DataFrame and returns a writer. Start it with a trigger of your choice,
or run it once with ``run_available_now``. No job uses a watermark, because late-arriving updates
must be applied however late they are. Use a separate store from the batch warehouse.

The customer, order validation and daily sales streams write changelogs. Read their tables with
``assaymill.operators.changelog.read_current``.
"""
