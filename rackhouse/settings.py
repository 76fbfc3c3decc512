"""Attribute allow-lists and output layouts of the published inventory tables.

Each layout is an ordered list of (attribute name in the monitoring API, published column name).
Tag attribute names differ between deployments, so jobs take these lists as arguments and the
values below are only the defaults for the landed data layout described in the README.
"""

# Stats collected for virtual machines.
VM_STATS = [
    "mem|consumed_average",
    "cpu|usage_average",
    "guestfilesystem|usage_total",
    "guestfilesystem|capacity_total",
]

# Stats collected for hypervisor hosts.
HOST_STATS = [
    "summary|number_running_vcpus",
    "cpu|usage_average",
    "mem|granted_average",
    "mem|host_usagePct",
    "mem|reservedCapacityPct",
    "mem|overhead_average",
    "sys|uptime_latest",
    "diskspace|total_usage",
]

# VM attributes and the column each becomes, in published order (before derived columns).
VM_LAYOUT = [
    ("config|name", "VM Name"),
    ("summary|runtime|powerState", "Power State"),
    ("summary|folder", "VCenter Folder"),
    ("summary|customTag:AppCode|customTagValue", "App ID"),
    ("config|version", "VM Hardware Version"),
    ("summary|guest|toolsVersion", "VM Tools Version"),
    ("summary|guest|fullName", "Operating System"),
    ("summary|guest|ipAddress", "Guest IP Address"),
    ("net:4000|mac_address", "MAC Address"),
    ("config|hardware|memoryKB", "Memory"),
    ("mem|consumed_average", "Memory Utilization"),
    ("config|hardware|numCpu", "Virtual CPU"),
    ("config|hardware|numCoresPerSocket", "Cores Per Socket"),
    ("cpu|usage_average", "CPU Usage"),
    ("config|hardware|diskSpace", "Total Disk Space"),
    ("guestfilesystem|usage_total", "Disk Utlization (TB)"),
    ("guestfilesystem|capacity_total", "Disk Capacity"),
    ("summary|parentHost", "Current Host"),
    ("summary|parentCluster", "Cluster"),
    ("summary|parentVcenter", "vCenter"),
    ("summary|datastore", "Datastore"),
    ("summary|customTag:LastImageBackup|customTagValue", "PPDM Backup"),
    ("summary|tagJson", "Vsphere"),
    ("summary|customTag:LastAgentBackup|customTagValue", "Last Successful Backup"),
]

# Host attributes and the column each becomes, in published order (before derived columns).
HOST_LAYOUT = [
    ("config|name", "Name"),
    ("Certificate Summary|Host Certificate|End Date", "Cert END"),
    ("summary|parentVcenter", "vCenter"),
    ("summary|parentDatacenter", "Datacenter"),
    ("summary|parentCluster", "Cluster"),
    ("net|mgmt_address", "Mgm IP"),
    ("summary|version", "ESXi Version"),
    ("hardware|vendorModel", "HW Model"),
    ("hardware|serialNumberTag", "HW Serial no"),
    ("runtime|maintenanceState", "Maintenance state"),
    ("runtime|connectionState", "Connection state"),
    ("config|diskSpace", "Datastore Disk Space"),
    ("cpu|numCpuSockets", "Socket"),
    ("hardware|cpuInfo|numCpuCores", "Cores"),
    ("summary|number_running_vcpus", "vCPU Allocated"),
    ("cpu|usage_average", "Host CPU Usage %"),
    ("hardware|memorySize", "Host Memory | GB"),
    ("mem|granted_average", "Memory Allocated | GB"),
    ("mem|host_usagePct", "Host Mem Usage %"),
    ("mem|reservedCapacityPct", "Memory Reserved %"),
    ("mem|overhead_average", "Memory Overhead"),
    ("cpu|cpuModel", "CPU Model"),
    ("sys|uptime_latest", "System|Uptime (Day(s))"),
    ("diskspace|total_usage", "Disk Utilization | GB"),
]

# Columns of a backup job report, by header name (order and set vary per report).
BACKUP_REPORT_COLUMNS = [
    "Server", "Client", "Domain", "Job Type", "Status", "Start Time", "End Time", "Duration (s)",
    "Bytes Scanned", "Bytes Protected", "Policy", "Error",
]

# Columns of a NAS share export, by header name.
NAS_EXPORT_COLUMNS = [
    "Path", "Share Name", "Allocated Size", "Allocated Unit", "Used Size", "Used Unit",
    "APP-IDs from Share Descriptions", "Clients", "Cluster", "Protocol",
]
