SELECT layer, session_id, device_key AS camera_key, name, position, serial, synced_at
FROM catalog_devices
WHERE device_kind = 'camera'
