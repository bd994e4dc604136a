"""Jobs that build the four layers, listed in pipeline order.

landing:         validation of landed files, read as a table of lines
bronze:          ingestion of deliveries, with audit columns
cleansing:       per-feed rules; `silver` stores valid rows and `quarantine` stores rejected rows
checks:          integrity checks for the silver tables
star:            dimension and fact tables, persisted by `gold`
patient_history: patient change tracking across deliveries
marts:           data marts for dashboards
full_run:        single entry point that builds all layers
records:         read access to the layers, persisted or not, for jobs and reports
"""
