-- The silver encounters as they stood after each delivery.
SELECT batch_id, e.* EXCLUDE (entered, replaced)
FROM encounter_deliveries JOIN encounter_periods e ON entered <= batch_id AND (replaced IS NULL OR batch_id < replaced)
