-- The landed encounter lines in the declared types.
SELECT file_name, texts[1] AS id, times[2] AS start_ts, times[3] AS stop_ts, texts[4] AS patient,
       texts[5] AS organization, texts[6] AS provider, texts[7] AS payer, texts[8] AS encounterclass, texts[9] AS code,
       texts[10] AS description, doubles[11] AS base_encounter_cost, doubles[12] AS total_claim_cost,
       doubles[13] AS payer_coverage, texts[14] AS reasoncode, texts[15] AS reasondescription
FROM landed_fields
WHERE feed = 'encounters'
