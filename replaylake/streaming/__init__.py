"""Restartable streams that incrementally update warehouse tables as files arrive."""
