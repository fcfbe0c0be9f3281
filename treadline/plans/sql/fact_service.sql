SELECT * FROM service_events
