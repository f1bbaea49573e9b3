SELECT layer, session_id, device_key AS tracker_key, serial, model, synced_at
FROM catalog_devices
WHERE device_kind = 'tracker'
