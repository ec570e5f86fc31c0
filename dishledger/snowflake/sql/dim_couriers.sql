-- uses: courier_versions
SELECT courier_id, courier_name, active_from, active_to FROM courier_versions
