"""DataFrame -> DataFrame operators: studies, sites, assignments, directories,
validation, study creation, incremental cursors and scalable ordering helpers."""
